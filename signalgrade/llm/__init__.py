"""Operators for preparing text corpora: filtering, de-duplication, scoring and encoding."""
