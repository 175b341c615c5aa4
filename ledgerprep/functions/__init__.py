"""Column expressions for the text, numbers and dates found in ledger files."""
