"""Management reports, implemented as functions that take tables and return a DataFrame."""
