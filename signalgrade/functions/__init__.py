"""Column expressions: addresses, request URLs, billing calendar, scoring and formatting."""
