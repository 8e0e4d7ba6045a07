"""riskline: Spark-native tabular risk classification.

Cleans and profiles exam tables, prepares features without leaking held-out
rows, makes reproducible stratified splits, trains and compares classifiers,
computes exact evaluation metrics and curves, scores records in batch or as a
stream, and aggregates request rates and latencies over event-time windows.

Subpackages:

* ``sources``   - readers and writers (raw exam files, JSON request bodies,
  CSV, run tables, saved models).
* ``functions`` - column-expression helpers (decimal parsing, seeded hashing,
  exact running totals computed in buckets).
* ``operators`` - DataFrame -> DataFrame operators (cleaning, features,
  sampling, evaluation, profiling, scoring, telemetry, training).
* ``plans``     - end-to-end jobs over a folder of tables, one per query.
* ``streaming`` - Structured Streaming jobs for scoring and request telemetry.
"""

__version__ = "0.1.0"
