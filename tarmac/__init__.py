"""tarmac: arrival-delay analytics for airline on-time records on Spark.

Subpackages:

- ``functions``: column expressions (integer text, clocks, bands, names).
- ``sources``: readers of flight tables and raw extract lines.
- ``operators``: DataFrame-to-DataFrame steps for cleaning, profiling,
  features, modelling, metrics and tuning.
- ``plans``: runnable queries and jobs that wire operators together.
- ``streaming``: Structured Streaming jobs over a feed of flight records.
"""

__version__ = "0.1.0"
