"""End-to-end declaration jobs."""
