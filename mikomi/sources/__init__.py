"""Readers for stored tables and source CSV files, and writers for publishing results."""
