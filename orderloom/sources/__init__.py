"""Readers and writers for tables, text files, exports and databases."""
