"""Readers for dataset tables, export files and message topics."""
