"""Column expressions for row-level transformations that need no shuffle."""
