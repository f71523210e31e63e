"""Generic relational building blocks that work on any table."""
