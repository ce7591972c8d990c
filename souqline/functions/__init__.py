"""Column expressions for the recurring cleaning rules of hand-typed sheets."""
