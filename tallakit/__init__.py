"""tallakit: household-survey integration, statistics and stunting models on Spark.

Subpackages:

- ``functions``: column expressions (cleaning, parsing, decoding, keys, geography).
- ``operators``: DataFrame-to-DataFrame steps (cleaning, deduplication, joins,
  statistics, ranking, geography).
- ``sources``: module tables, CSV and JSON readers and writers.
- ``plans``: end-to-end jobs that read a folder of module tables.
- ``ml``: feature preparation, classifiers, evaluation and model selection.
- ``streaming``: incremental ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
