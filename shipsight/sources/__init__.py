"""Reading the raw feeds and writing snapshots."""
