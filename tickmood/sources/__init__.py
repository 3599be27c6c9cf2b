"""Data sources and sinks: datasets, exports, the message broker and stored tables."""
