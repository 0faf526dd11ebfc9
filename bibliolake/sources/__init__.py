"""Readers for snapshot folders, CSV folders and archives of their raw lines."""
