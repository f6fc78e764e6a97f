"""Readers and writers: site tables, vendor CSV files and the versioned store."""
