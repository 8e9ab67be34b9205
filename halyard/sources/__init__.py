"""Readers of the raw tables and files, with declared schemas."""
