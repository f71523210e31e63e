"""Readers and writers: typed input tables and the published snapshot."""
