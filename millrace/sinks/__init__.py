"""Writers: CSV exports, versioned and keyed tables, message topics, micro-batch sinks."""
