"""Statistical estimation, data mining and lightweight models for the sales tables."""
