"""Structured Streaming jobs that incrementally update lake tables.

Each ``start_*`` function returns a running query that checkpoints to the lake. Processing is
idempotent, so replaying a micro-batch after a failure produces the same results.

None of the jobs uses a watermark. Lateness is determined by a reading's delivery date, not by file
arrival order, and a watermark would silently drop late rows instead of quarantining them. State
that grows with the fleet is kept in date-partitioned tables rather than in the state store.

The cost of a micro-batch is proportional to its size, as it only appends its partial aggregates.
A delivery's partials are merged into the result tables once, when a micro-batch contains no new
rows for that delivery. Until then they are merged on read, so results are up to date after every
micro-batch.
"""
