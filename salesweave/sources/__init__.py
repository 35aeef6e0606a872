"""Readers and writers for raw tables, files, the data lake and the warehouse."""
