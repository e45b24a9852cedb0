"""Table readers, period scans and writers."""
