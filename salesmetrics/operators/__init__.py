"""DataFrame-to-DataFrame operators over the sales table."""
