"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Each job processes the data that has arrived since its last run in ``output_dir``, and returns the table.
Meter data can arrive weeks late and must still be included, so none of the jobs sets a watermark.
"""
