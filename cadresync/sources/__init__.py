"""Data sources and sinks: web services, file-based tables and databases."""
