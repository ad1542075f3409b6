"""Readers and writers for source tables, landed feeds, stored tables and exports."""
