"""Multi-stage pipelines: the nightly refresh, and CSV export and restore."""
