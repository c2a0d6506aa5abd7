"""Structured Streaming jobs: micro-batches applied to warehouse tables through
``foreachBatch``, with stream progress in the query checkpoint."""
