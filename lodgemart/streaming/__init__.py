"""Structured Streaming jobs that keep warehouse tables current between builds.

Every job takes a raw stream and a warehouse, and returns a `StreamJob` to start. Messages can arrive weeks
late and must still be processed, so no job sets a watermark.
"""
