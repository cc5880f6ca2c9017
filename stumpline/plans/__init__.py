"""Batch jobs.

Each job is a function that takes DataFrames. Its ``_query`` counterpart runs it against an
archive directory, and ``sql/`` holds the equivalent reference SQL used by the tests.
"""
