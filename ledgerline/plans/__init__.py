"""End-to-end jobs over the finance tables, one function per report."""
