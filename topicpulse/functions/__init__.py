"""Column builders. All are row-level Spark expressions, usable in batch and streaming queries."""
