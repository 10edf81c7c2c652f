"""Individual steps of the daily load, for tracing the lineage of a value."""
