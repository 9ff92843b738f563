"""Readers and writers for landing files, delimited text and the table store."""
