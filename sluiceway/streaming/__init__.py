"""Structured Streaming versions of the jobs, which resume from checkpoints after a restart."""
