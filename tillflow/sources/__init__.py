"""Data sources and sinks: topics, exported tables and the data lake."""
