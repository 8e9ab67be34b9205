"""Column-expression helpers: distributions, text and dates."""
