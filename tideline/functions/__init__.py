"""Column expressions: event-time arithmetic and strict text parsing."""
