"""Readers and writers for panels, uploads, reports and job outputs."""
