"""Structured Streaming jobs over table folders that continuously receive new files.

A job processes the available files and returns its stored result; with ``every`` it keeps running.
When restarted with the same ``output_dir``, it resumes from its checkpoint. Late rows are never
dropped, so results do not depend on row order or micro-batch boundaries.
"""
