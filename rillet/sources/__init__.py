"""Readers for the event tables, text folders, broker topics and databases."""
