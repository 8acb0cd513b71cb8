"""The report's four pages, its views, the dashboard snapshot and the CSV exports."""
