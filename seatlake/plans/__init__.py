"""Jobs that ingest, build, refresh, repair and release the warehouse tables."""
