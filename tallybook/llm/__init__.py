"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. See the package's ``README.md`` for a guide.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
