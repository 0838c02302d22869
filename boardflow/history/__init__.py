"""Reconstruct historical and current posting state from CDC events."""
