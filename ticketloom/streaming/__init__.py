"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each job takes ``(spark, data_dir, workspace)``, processes any new files and returns its output
table. Calling it again with the same workspace resumes from the last checkpoint.
"""
