"""Column expressions that parse, clean and format ledger values."""
