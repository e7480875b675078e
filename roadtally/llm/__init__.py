"""Text corpus preprocessing for language model training.

Operators take DataFrames and read only their documented columns; other columns are ignored regardless of name.
`queries` applies each operator to the standard tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
