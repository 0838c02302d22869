"""Dashboard reports on postings, campaigns and visitors."""
