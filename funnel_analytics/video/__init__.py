"""Video engagement: ingestion and flattening of view events and snapshots, and viewer analytics."""
