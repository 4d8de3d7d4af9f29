"""Batch jobs, organized by business domain.

A job is a function ``job(spark, source, *, ...) -> DataFrame``. ``source`` locates the input tables (see
`merchlake.sources.tables.Source`). Jobs that write output accept an output directory, ``out``, which
defaults to a new directory under ``spark.checkpoint.dir``.
"""
