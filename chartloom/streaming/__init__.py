"""Structured Streaming jobs that update tables incrementally as data arrives.

Health records can arrive years late and out of order, so no job uses a watermark: late rows are never
dropped, and results do not depend on micro-batch boundaries.
"""
