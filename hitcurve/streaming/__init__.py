"""Streaming jobs that update tables incrementally as chart files arrive.

Chart rows can arrive years late, so no job uses a watermark, and results are independent of arrival order and
batching. Sinks are idempotent per batch: a stopped job resumes without losing or duplicating rows.
"""
