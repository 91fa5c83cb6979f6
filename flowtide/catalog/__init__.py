"""Ready-made queries over a bucket stored as Parquet tables.

Every query is a function ``(spark, root)``: ``root`` is a folder holding
``capture_objects``, ``capture_lines`` and ``incoming_lines`` as Parquet. Each
reads those tables, runs the library's operators and returns a DataFrame.
Queries share one lake per version of the bucket tables, placed by
:func:`flowtide.catalog.bucket.lake` in the session's shared checkpoint folder:
each layer is built once, stored, and read by every later query.
"""
