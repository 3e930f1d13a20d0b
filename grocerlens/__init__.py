"""grocerlens: point-of-sale analytics for a member-owned grocery store, on Spark.

The library reads register lines (from Parquet tables, from the tills' raw
delimited export files, or as a stream), cleans them, reports sales by owner,
month, department and product, profiles result tables, segments owners with
k-medoids, and mines association rules from owners'
purchase histories.  Every step is a Spark job that returns a DataFrame.

Layout:

* ``functions``  column expressions (time parsing, the item-sale rule, labels)
* ``sources``    readers: Parquet tables, the transaction-table scan, SQL text,
                 till export files
* ``operators``  reusable distributed operators (sampling, top-k, cumulative
                 counts, profiles, mean ranks, item sets, clustering)
* ``plans``      the analyses composed from them
* ``streaming``  Structured Streaming versions of ingest and monthly sales
* ``jobs``       one function per named analysis, taking ``(spark, tables_dir)``
"""

__all__ = ["jobs"]
