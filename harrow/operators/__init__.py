"""DataFrame -> DataFrame operators, grouped by area of work."""
