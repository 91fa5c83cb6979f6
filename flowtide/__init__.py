"""flowtide: network-flow captures refined into bronze, silver and gold tables,
profiled, summarised and classified, as Spark jobs.

Subpackages: ``schema`` (the flow columns), ``functions`` (column expressions),
``sources`` (bucket and lake), ``operators`` (DataFrame operators), ``plans``
(layer, training and detection jobs), ``streaming`` (landing-folder streams)
and ``catalog`` (ready-made queries over a bucket of Parquet tables).
"""
