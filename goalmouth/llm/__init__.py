"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing.

Nothing else in the library depends on this package. All its operators follow these rules:

- Rows with a null id are dropped.
- Null text is treated as an empty string, and text is never truncated.
- Deduplication compares raw bytes. Other operators replace invalid UTF-8 with U+FFFD.
- Only the documented input columns are read, so other columns may have any name.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor reruns only
  its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
