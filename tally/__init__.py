"""tally: batch and streaming analytics on Spark.

Partitioned-table reports, loan reconciliation joins, data profiling, set
similarity between users and songs, and MLlib classifiers, text models and
k-means segmentations, all written as DataFrame / Spark SQL jobs.

Layout:
    sources/    reading and writing tables (delimited uploads, partitioned
                tables, incremental loads)
    functions/  column-level helpers (key-hash splits, tokens, vectors)
    operators/  DataFrame -> DataFrame building blocks
    plans/      runnable jobs over a folder of tables: (spark, folder) -> DataFrame
    streaming/  Structured Streaming versions of the running reports
"""

__version__ = "0.1.0"
