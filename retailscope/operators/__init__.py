"""DataFrame -> DataFrame analytics over the sales table."""
