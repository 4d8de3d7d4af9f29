"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library depends on this package. Its executor-side code is pickled by value and shipped with each
job, so executors need only numpy, pandas, pyarrow, xxhash and tokenizers.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
