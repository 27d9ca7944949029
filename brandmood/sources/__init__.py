"""Sources and sinks: input tables, message channels, stores, databases and text files."""
