"""Text corpus preprocessing for language model training.

The operators take documents as a DataFrame with an integer `doc_id` and a string `text`. Ids may be
null or duplicated. Operators that add columns overwrite input columns with the same names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
