"""Readers for the raw tables and the API responses."""
