"""I/O for watched folders, stored tables, vocabularies and shared scratch space."""
