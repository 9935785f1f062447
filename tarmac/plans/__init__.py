"""Whole jobs: the warehouse refresh and one entry point per published query."""
