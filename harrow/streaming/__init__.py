"""Incremental and streaming versions of the jobs (Structured Streaming).

Progress lives in checkpoint folders below the shared folder, so a stopped
job resumes where it left off. Every micro-batch is handled idempotently: a
batch replayed after a failure rewrites what it wrote the first time.
"""
