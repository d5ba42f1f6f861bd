"""Structured Streaming building blocks: draining queries, per-key results, stored state,
exact lateness gates and idempotent table sinks."""
