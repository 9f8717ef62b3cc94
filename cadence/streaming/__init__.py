"""Structured Streaming over the scrobble event feed.

The pipeline has two stages, each an exactly-once streaming query with its
own checkpoint:

1. ``dedup`` reads the raw feed and writes every ``event_id`` once (the
   earliest copy) to a deduplicated event table;
2. the feed queries (play counts, sessions, windows, side outputs, ...) read
   that table as a stream and keep their results current.

Everything here is source-agnostic: the functions take and return streaming
DataFrames, so a Kafka or cloud-file source can replace the Parquet folder.
"""
