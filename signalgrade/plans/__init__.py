"""End-to-end jobs of the scheme, each a lazy DataFrame plan over the input tables."""
