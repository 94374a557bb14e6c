"""Readers and writers for input tables, text formats, output folders and incrementally updated tables."""
