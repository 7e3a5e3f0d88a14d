"""Data sources and sinks: feeds, the store and the shared working directory."""
