"""Generic DataFrame operators: version history, latest record, lookups."""
