"""tessera: batch and streaming data jobs written as plain PySpark DataFrame code.

The package covers six workloads:

* text indexing - current-file selection, line and word splitting, document
  and positional inverted indexes (``tessera.operators.text_index``);
* link analysis - edge parsing, graph profiling and fixed-round PageRank
  (``tessera.operators.graph``);
* movie ratings - lenient casts, quarantine, upserts, profiling and
  top lists (``tessera.operators.ratings``) plus ALS recommendation
  (``tessera.operators.recommend``);
* dart counting - per-file validation, point classification and pi
  estimates (``tessera.operators.points``);
* purchase scoring - a stored linear classifier applied to request logs
  (``tessera.operators.scoring``);
* time requests - ISO 8601 parsing and the JSON replies of a time service
  (``tessera.operators.times``).

Column expressions live in ``tessera.functions``, readers and writers in
``tessera.sources``, end-to-end jobs over a folder of tables in
``tessera.plans`` and restartable Structured Streaming jobs in
``tessera.streaming``.
"""

__version__ = "0.1.0"
