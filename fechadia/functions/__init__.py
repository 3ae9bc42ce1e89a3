"""Column expressions for money, dates, text and fixed-width record layouts."""
