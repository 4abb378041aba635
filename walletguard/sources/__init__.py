"""Declared schemas, table readers, the raw feed parser and file sinks."""
