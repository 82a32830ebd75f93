"""Sources and sinks: stored tables, CSV exports, landing folders and shared storage."""
