"""Structured Streaming jobs: file ingestion, change consumption with insert-only
merges, change-feed upserts and chained refreshes. Every job keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off, and writes each
micro-batch to a folder named after its batch id, so a replayed batch overwrites its
own output instead of adding to it."""
