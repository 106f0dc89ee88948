"""Readers and writers for tables, audio folders, CSV files and scratch storage."""
