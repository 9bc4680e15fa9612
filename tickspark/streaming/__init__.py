"""Structured Streaming jobs over growing tick and poll tables.

Every stream is checkpointed and writes through ``foreachBatch`` with writes
that are idempotent per micro-batch, so a batch replayed after a failure or a
restart changes nothing: tables keyed by batch are overwritten, upserts
replace whole rows, and appends skip keys already stored.
"""
