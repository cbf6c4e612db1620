"""Readers and writers for feed tables, delivered files and job output tables."""
