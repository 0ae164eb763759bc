"""Readers and writers for input tables, archive responses, station CSV files and stored tables."""
