"""I/O for CSV exports, typed tables, the data lake, reports and working directories."""
