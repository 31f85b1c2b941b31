"""Stagewise: stage, clean, check and reconcile tabular item data on Spark.

Subpackages:

* ``functions`` - column expressions shared by all operators.
* ``sources``   - readers: Parquet tables, load batches, CSV and xlsx folders,
  the newest drop file, and multi-source extracts.
* ``operators`` - DataFrame-to-DataFrame steps: cleaning, combining, editing,
  profiling and validation checks, reconciliation with master data, bill of
  materials graph checks and approximate sketches.
* ``sinks``     - writers: tables, xlsx workbooks, findings and loader files.
* ``plans``     - end-to-end jobs and the item rule pack with its runner.
* ``streaming`` - Structured Streaming staging and batch profiles.
"""

__version__ = "0.1.0"
