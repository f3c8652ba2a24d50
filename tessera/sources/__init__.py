"""Sources and sinks: table loading, file readers and record parsers."""
