"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its main result as a DataFrame.

Jobs that write output also take a ``workspace``, which defaults to a new temporary one.
Inference jobs load their saved model from the given workspace, and train it first only if no
workspace is passed. Where a result can be expressed in SQL, ``sql/`` holds the reference query.
"""
