"""Structured Streaming jobs over append-only file sources.

Each job processes the available files, writes its result to ``output_dir`` and returns it.
Rerunning with the same ``output_dir`` reads only new files. Rows may arrive arbitrarily late, so
the jobs use no watermarks and never drop late data.
"""
