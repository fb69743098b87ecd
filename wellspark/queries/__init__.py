"""Predefined jobs with the signature ``job(spark, data_dir) -> DataFrame``.

``data_dir`` contains the source tables as ``<name>.parquet``. Jobs that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``sql`` directory defines the tabular jobs' results in DuckDB SQL; see :mod:`wellspark.queries.definitions`.
"""
