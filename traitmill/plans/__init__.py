"""Batch jobs, with one package per domain.

A job is a function that takes a SparkSession and the source data directory and returns its result.
Jobs that write output also take an `out_dir`, which defaults to scratch space. Each job's module
exposes the underlying DataFrame transformation for reuse. Jobs clean up their own intermediate
data when they finish.
"""
