"""Storage for job output and intermediate data, on any file system that Spark supports."""
