"""Column expressions for parsing, labelling and geometry, using Spark's built-in functions."""
