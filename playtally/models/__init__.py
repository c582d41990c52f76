"""Statistical models for metrics that are estimated rather than aggregated directly."""
