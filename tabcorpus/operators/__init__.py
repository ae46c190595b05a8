"""DataFrame -> DataFrame operators, keyed by dataset columns."""
