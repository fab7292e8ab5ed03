"""Structured Streaming jobs that incrementally update lake tables.

Events can arrive weeks late and must not be dropped, so no job uses a watermark. Unbounded state
is kept in Parquet tables partitioned by day rather than in the state store, and each micro-batch
reads only the partitions it affects. Every job resumes from its checkpoint in the lake, and
replaying a micro-batch after a restart is idempotent.

Each job's `start_*` function takes an event stream, a lake and an optional trigger interval.
Without an interval, the job processes all available data and then stops.
"""
