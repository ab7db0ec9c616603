"""Reusable DataFrame operators: windows, rankings, joins, ordered scans,
sequence matching, state machines, timers and user hooks."""
