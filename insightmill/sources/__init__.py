"""Sources and sinks: catalog tables, definition directories, JSON exports and CSV results."""
