"""Incremental statistics with Structured Streaming.

Each stream de-duplicates its records with keyed streaming state, writes
the partial aggregate of every micro-batch to its own folder (a replayed
batch overwrites its folder, so a restart never counts twice), and the
current result is the sum of the partial aggregates."""
