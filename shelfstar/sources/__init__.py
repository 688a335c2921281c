"""Readers and writers: the raw listing feed, the warehouse tables, CSV
hand-off files and the shared scratch area used to cut lineage."""
