"""Sources and sinks: stored payloads, CSV histories, workbooks, tables on disk."""
