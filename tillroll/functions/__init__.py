"""Column expressions and SQL fragments for the order feed."""
