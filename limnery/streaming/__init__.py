"""Structured Streaming jobs.

Each job reads a table as a file stream, processes all available data and returns its stored result.
Rerunning with the same ``output`` resumes from the checkpoint and processes only new files, even
after a crash. Late and duplicate rows do not change the result.
"""
