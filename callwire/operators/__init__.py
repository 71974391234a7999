"""DataFrame-to-DataFrame operators; each runs unchanged on a table or a stream unless noted."""
