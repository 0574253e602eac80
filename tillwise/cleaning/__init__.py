"""Clean raw text exports into typed tables and report on their data quality."""
