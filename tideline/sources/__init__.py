"""Feed readers, raw line parsers, sinks and message topics."""
