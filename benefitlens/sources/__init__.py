"""Readers and writers: feed tables, CSV files, lookups, defaults and load state."""
