"""Data quality checks: pre-load source validation and post-load warehouse audits."""
