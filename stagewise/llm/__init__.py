"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and a ``*_query``
function that applies it to a folder of Parquet tables. Functions that run
inside tasks are imported on the executors, so the package must be installed
there (or shipped with ``spark.submit.pyFiles``).
"""
