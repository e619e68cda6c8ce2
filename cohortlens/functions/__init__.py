"""Column-level helpers built from Spark's native expressions, plus the
distribution tails used on small result rows."""
