"""Column expressions for parsing, money, date arithmetic, text and distances."""
