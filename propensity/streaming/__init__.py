"""Persistent tables maintained incrementally by Structured Streaming.

No watermarks are used, so late data is never dropped and each table always matches its batch
equivalent over all input read so far.
"""
