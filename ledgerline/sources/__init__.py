"""Readers for the landing tables and raw CSV landing folders."""
