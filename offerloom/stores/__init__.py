"""Output stores for jobs. Every write is atomic and idempotent."""
