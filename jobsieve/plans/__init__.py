"""Batch jobs and reports.

Each module provides DataFrame transformations, and entry points of the form
``job(spark, data_dir, ...)`` that read the landed tables and apply them. Entry points that
write output take ``out_dir``, which defaults to a new folder in the shared workspace.
"""
