"""Reusable DataFrame operators shared across jobs."""
