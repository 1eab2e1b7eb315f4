"""Data sources and sinks: folders, tables, databases, archives and export files."""
