"""Machine learning and graph models for scoring postings, clicks and visitors."""
