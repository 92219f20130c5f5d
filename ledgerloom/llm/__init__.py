"""Text corpus preparation for language model training: filter, deduplicate, mix and tokenize.

Nothing else in the library depends on this package. Its functions are pickled by value with the
tasks that use them, so executors need numpy, pyarrow and regex installed, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
