"""Structured Streaming versions of the flow and scoring jobs.

Each stream reads its table with a declared schema, keeps a checkpoint in
shared storage and writes every micro-batch into a folder named after the
batch id with overwrite semantics.  A batch replayed after a failure
therefore replaces its own output, and a restarted query resumes from the
checkpoint without losing or repeating input.
"""
