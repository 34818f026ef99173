"""Sources and sinks: table readers, CSV and log-line parsing, the versioned store."""
