"""Structured Streaming jobs.

Each job processes the new files in its input folder in micro-batches and returns a snapshot of its
output. When restarted with the same `output_dir`, it resumes from its checkpoint. If an `interval` is
given, the job keeps polling for new files instead of returning.
"""
