"""Structured Streaming jobs.

Each job streams an input table's files, processes the available data and stops, so it can be
scheduled as often as fresh results are needed. Progress is checkpointed per target table, and the
next run with the same output directory resumes from that checkpoint.

Late data is always accepted, so no watermarks are used.
"""
