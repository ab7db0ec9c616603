"""tideline: event-stream analytics as plain Spark DataFrame jobs.

Click, behaviour, order, payment, login and sensor feeds are analysed with
window counts, top-N rankings, distinct counts, interval and window joins,
reconciliation, late-data handling, event-sequence detection, timers and
upsert sinks, each as a batch job and, where time matters, as a Structured
Streaming job.
"""

__version__ = "0.1.0"
