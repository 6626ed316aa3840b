"""Declared schemas, readers for the input tables and writers for job outputs."""
