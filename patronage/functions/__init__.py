"""Domain-independent utilities: column expressions, quantiles, ranks and statistical tests."""
