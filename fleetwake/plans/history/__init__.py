"""Loading, validation and maintenance of the history table."""
