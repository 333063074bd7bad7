"""Column expressions: name folding, lenient casts, market-list parsing,
display labels and interval statistics."""
