"""Structured Streaming jobs over the landed feeds.

Each job reads a feed as a stream, keeps its progress in a checkpoint folder
and writes its result table so that, after any number of stops and restarts,
the table equals the batch result over everything that has landed.
"""
