"""Column expressions: price arithmetic, feed parsing and display rules."""
