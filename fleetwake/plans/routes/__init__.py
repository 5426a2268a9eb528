"""Speed, delay and service reports per route."""
