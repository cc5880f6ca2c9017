"""Readers and writers for the archive, CSV files, stored tables and local exports."""
