"""Structured Streaming jobs that update tables incrementally as rows arrive.

Label events can arrive months late or be redelivered, and neither may affect the results, so a
watermark could never evict any state. Spark's stateful operators would also shuffle all duplicates
of an event, or all events in a history, to a single task. State is therefore stored in tables, and
each micro-batch uses the same skew-resistant operators as the batch jobs.

``writers`` builds the queries from any streaming DataFrame; ``jobs`` runs them on the source
tables until all available data is processed.
"""
