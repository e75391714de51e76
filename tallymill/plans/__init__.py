"""Prebuilt jobs and reports for academic records, sales deliveries and census data.

Functions that take ``(spark, data_dir)`` read tables from ``<data_dir>/<name>.parquet`` and
return their result. Those that also write take an ``output_dir``; if it is omitted, output goes to
a scratch directory that exists for the lifetime of the application.
"""
