"""Structured Streaming jobs. Each resumes from its checkpoint after a stop or cluster failure.

Only fixed-size state is kept in Spark's state store; the rest is kept in tables, for two reasons.
Allowed lateness is unbounded, so no watermark could ever evict a period's state. And the state
store assigns each key to a single task, whereas joining a micro-batch with a table can distribute
a skewed vehicle ID across the whole cluster.
"""
