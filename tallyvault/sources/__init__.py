"""Readers and writers for stored tables, CSV files, versioned tables and scratch space."""
