"""Structured Streaming jobs over raw reading files as they land in a folder.

Every job reads the landing folder as a file stream (oldest files first, a bounded number of
files per micro-batch), keeps its progress and state in a checkpoint folder, and writes to a
sink whose final content equals the matching batch job over all rows. Jobs run with an
availableNow trigger: they process what has landed and stop, which suits both scheduled runs
and tests; a long-running deployment uses a processing-time trigger instead.
"""
