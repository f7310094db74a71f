"""Operators that prepare text and embedding tables for training language models.

Each module holds one operator with a general interface and a ``*_from_tables`` function
that applies it to the tables of a data folder. Nothing else in the library imports this
package.
"""

from pyspark import cloudpickle

import omicsweave

# Functions travel to Python workers by value, so executors need only PySpark, numpy,
# pyarrow and the tokenizers library, not an installed copy of this package.
cloudpickle.register_pickle_by_value(omicsweave)
