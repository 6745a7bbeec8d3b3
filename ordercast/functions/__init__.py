"""Column expressions for date windows, feature encoding, strict CSV parsing and scoring."""
