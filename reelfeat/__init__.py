"""reelfeat: movie-rating feature engineering, embeddings and word counts on Spark.

The library is a set of functions that take and return Spark DataFrames:

* ``sources``   – declared schemas, readers and writers for the raw inputs.
* ``functions`` – column expressions (rating parsing, tokenizing, vectors, hash draws).
* ``operators`` – DataFrame operators: cleaning, statistics, encoders, sequences,
  transition graphs, random walks, embeddings, classification, word counts.
* ``plans``     – end-to-end jobs that read the raw tables from a folder and return
  one result DataFrame each.
* ``streaming`` – Structured Streaming versions of the ingest and running-aggregate jobs.
"""

__version__ = "0.1.0"
