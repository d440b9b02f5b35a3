"""kestrel: train, score and evaluate models on large tables with Spark SQL and Spark ML.

The package is a set of functions over DataFrames. The caller owns the
SparkSession; every function takes DataFrames (or a folder of Parquet tables)
and returns DataFrames, so results can be filtered, joined and written like any
other table.

Layout
------
``sources``    readers and writers: Parquet tables, LIBSVM text, point lines.
``functions``  column expressions: hash splits, dense vectors, text tokens.
``operators``  reusable operators: tree learners, hard voting, k-means cost,
               graph algorithms, recommenders, itemsets, sentiment.
``plans``      end-to-end jobs that read a folder of tables and return one
               result table each.
``streaming``  Structured Streaming jobs over the same tables.
"""

__version__ = "0.1.0"
