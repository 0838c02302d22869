"""Synchronize the dashboard's sink tables with their sources."""
