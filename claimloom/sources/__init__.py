"""Data sources and sinks: landing folders, extracts and the warehouse."""
