"""Structured Streaming jobs over the listing feed: late-arrival counts by
event time, running per-day feed indicators and daily fact ingestion. Each
persists progress in a checkpoint and writes idempotently per micro-batch, so
a stopped and restarted stream neither loses nor doubles rows."""
