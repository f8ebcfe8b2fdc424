"""Sources and sinks: review tables, CSV uploads and CSV export."""
