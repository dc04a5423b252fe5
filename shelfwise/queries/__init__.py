"""Predefined queries that run each job and report against a data directory.

Each public function in this package takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains
the tables defined in ``shelfwise.sources.tables``. Queries write any output to a new directory under
``spark.checkpoint.dir``.
"""
