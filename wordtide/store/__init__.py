"""Counts kept as tables: versions that switch several tables at once, and the stored word counts."""
