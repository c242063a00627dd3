"""Readers and writers for tables, reports and the warehouse."""
