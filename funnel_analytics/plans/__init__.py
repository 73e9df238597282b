"""Multi-job pipelines: the full refresh, the catalog, and the raw layer inventory."""
