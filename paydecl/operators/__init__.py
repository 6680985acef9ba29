"""DataFrame operators of the declaration jobs."""
