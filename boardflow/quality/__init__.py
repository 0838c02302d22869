"""Data quality checks for the source tables and topics."""
