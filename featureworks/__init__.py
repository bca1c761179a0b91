"""featureworks: feature engineering, a versioned feature store and regression models on Spark.

The package turns raw rental-listing feeds and customer transaction histories into
clean tables, per-customer features and trained MLlib models. Everything is expressed
with DataFrames, Spark SQL functions and ``pyspark.ml`` stages so that Catalyst plans
the work and executors do it; only archive and CSV decoding run Python on executors.

Layout:

* ``functions``  column expressions (parsing, calendar flags, exact money sums)
* ``sources``    table readers and the listing-file decoder
* ``operators``  DataFrame-to-DataFrame building blocks (ordering, rolling frames,
                 copy detection, versions, scaling, encoding, splits, sketches)
* ``models``     persistable ML stages and the two forest models
* ``plans``      the jobs: each takes a session and a folder of tables and returns a DataFrame
* ``streaming``  Structured Streaming and incremental versions of the loading jobs
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]
