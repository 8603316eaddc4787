"""claimsight: Spark jobs for insurance claims, fraud models and scoring monitors.

The package is a library of functions from DataFrame to DataFrame, grouped by
what they work on:

- ``functions``: column expressions (strict dates, amount bands, keyed random
  draws, hashes, metric formulas).
- ``sources``: table loading with declared schemas, CSV / JSON / table sinks,
  and the scoring-request decoder.
- ``operators``: claims transforms, data-quality rules, fraud data, model
  training and evaluation, privacy, explanations, vector search, monitoring.
- ``streaming``: Structured Streaming jobs with checkpointed, restartable sinks.
- ``plans``: the named jobs, each a function of ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
