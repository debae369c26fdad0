"""Readers and parsers for the rating files, the catalogue lines and the stored tables."""
