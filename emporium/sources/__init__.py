"""Input schemas, raw table readers, CSV scans and table sinks."""
