"""Sources and sinks: raw table reads, the clean-bar store and stored tables."""
