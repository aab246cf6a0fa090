"""Structured Streaming jobs that update tables incrementally as files arrive.

Historical data may arrive years late, so no watermark is safe. These jobs therefore persist their
state in tables split into parts, and each micro-batch rewrites only the affected parts.
Rerunning a job with the same ``target`` resumes from where it stopped.
"""
