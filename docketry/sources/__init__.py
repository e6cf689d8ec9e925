"""Readers of the raw tables, the court CSV reader and the shared work folder."""
