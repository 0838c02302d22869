"""Repair, audit and load incoming export files."""
