"""Reusable DataFrame transformations for the attrition jobs."""
