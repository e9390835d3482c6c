"""Operators that turn a web corpus into training data for language models.

They share these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Operators that return one row per input row accept `keep`, the input columns to pass through.
  Other columns are pruned, and an output column replaces a passthrough column of the same name.
- Intermediate results are Parquet tables under `spark.checkpoint.dir`, and all randomness is
  seeded, so a retried task produces the same rows.
"""

import sys

from pyspark import cloudpickle

# Serialise this package into task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
