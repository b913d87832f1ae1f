"""Document corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they handle edge cases as follows:

* Null text is treated as empty. A null ``doc_id`` is a valid id.
* Each input row yields one output row. Duplicate rows get identical results, and rows that share only their id are
  processed independently.
* Other columns pass through unchanged, unless overwritten by an output column of the same name.
* Empty input produces an empty result with the same output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
