"""vectorfold: clustering of large tables and streams of numeric vectors on Spark.

The package offers k-means with farthest-first seeding and the one-pass
Bradley-Fayyad-Reina (BFR) method, together with the ingestion, labelling,
scoring and monitoring jobs around them.  Every step is a DataFrame or
Structured Streaming plan; only small models (centroids, cluster summaries)
ever reach the Spark driver.

Layout:

* ``functions``  column expressions: vector validity, seeded hashes,
  Euclidean and Mahalanobis kernels;
* ``sources``    readers and writers for the raw inputs (typed vectors,
  chunk-file lines, label files, saved models);
* ``operators``  reusable operators: assignment, summaries, k-means, BFR;
* ``plans``      the named jobs a data team runs, each ``(spark, dir)``;
* ``streaming``  Structured Streaming jobs over arriving vectors.
"""

__version__ = "0.1.0"
