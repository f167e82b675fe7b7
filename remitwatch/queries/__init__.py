"""One entry point per report or job, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Entry points that write accept an ``output_dir``, which defaults to a scratch directory that is removed when
the application exits. Most modules have a companion ``_sql`` module with equivalent DuckDB queries, which
the tests use as a reference.
"""
