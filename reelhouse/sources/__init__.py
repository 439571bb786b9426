"""Readers and writers: catalog tables, JSON records, text lists and exports."""
