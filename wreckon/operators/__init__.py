"""Reusable DataFrame transformations for cleaning, profiling and exploring reports."""
