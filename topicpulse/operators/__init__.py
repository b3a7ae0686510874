"""DataFrame transformations that take their inputs as arguments and write no output tables."""
