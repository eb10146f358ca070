"""Column-level helpers: JSON parsing, time arithmetic, text formatting and
closed-form series maths, all as built-in Spark expressions."""
