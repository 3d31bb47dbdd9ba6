"""Readers for source tables and for a landing folder of business files."""
