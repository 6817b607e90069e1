"""Declared schemas, table readers, sinks and the model store."""
