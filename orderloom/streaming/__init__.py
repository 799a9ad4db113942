"""Structured Streaming jobs that update tables incrementally as source rows arrive.

The jobs don't use watermarks, because late-arriving rows must never be dropped.
"""
