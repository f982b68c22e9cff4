"""Batch jobs that load, update and publish warehouse tables."""
