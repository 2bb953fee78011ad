"""Readers and writers for ratings, models and results."""
