"""Structured Streaming jobs: landing, readiness, running reports and scoring.

File streams read landed files in arrival order; each micro-batch is merged
into partitioned tables with dynamic partition overwrite, so replaying a
batch after a failure rewrites the same partitions with the same content.
Checkpoints live under the shared work folder.
"""
