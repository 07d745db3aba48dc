"""Readers and writers of the landed tables, the message log and its archive."""
