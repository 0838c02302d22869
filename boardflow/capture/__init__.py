"""Publish, route, archive and compact change messages."""
