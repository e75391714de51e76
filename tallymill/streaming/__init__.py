"""Streaming jobs that apply the batch logic to incoming files with exactly-once semantics.

Each ``start_*`` function watches an inbox of Parquet files and returns the running query. Each
``replay_*`` function feeds a stored table through that stream and returns its output, for testing
the stream on historical data.
"""
