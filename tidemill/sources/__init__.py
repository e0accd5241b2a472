"""Readers and writers for message feeds, stored tables and output directories."""
