"""Readers: raw tables, delimited files, saved responses and documents."""
