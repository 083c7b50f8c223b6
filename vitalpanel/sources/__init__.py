"""Sources and sinks: raw snapshots, format-driven scans, period tables and archives."""
