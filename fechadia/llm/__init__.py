"""Text preprocessing for language models: corpus filtering, deduplication, mixing and storage.

Nothing else in the library depends on this package. Its task code is pickled by value, so
executors need NumPy, Arrow, Zstandard and the tokenizer libraries, but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
