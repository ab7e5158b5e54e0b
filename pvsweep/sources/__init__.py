"""Sources and sinks: fleet tables, weather sheets, TMY files, result tables and CSV export."""
