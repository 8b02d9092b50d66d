"""DataFrame transformations. None of them writes to a stored table."""
