"""Structured Streaming jobs.

Each job is a class bound to an output folder. `run` processes an input stream, resuming from the checkpoint in that
folder. `read` returns the current result and can be called from another process while the stream is running.

The jobs use no watermarks: corrections arrive up to six months late, and late data must never be dropped.
"""
