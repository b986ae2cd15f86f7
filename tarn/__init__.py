"""tarn: DataFrame jobs for customer, transaction, text, spatial, graph,
document, tree and message-feed data on Apache Spark.

Operators (``tarn.operators``) are plain functions from DataFrames to
DataFrames, so they compose with ``DataFrame.transform``.  Plans
(``tarn.plans``) bind operators to the tables of a data folder and hold the
write steps of whole jobs.  Streaming jobs live in ``tarn.streaming``.
"""

__version__ = "0.1.0"
