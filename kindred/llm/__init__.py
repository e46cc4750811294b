"""Operators that prepare training corpora for language models.

Every operator takes and returns DataFrames. Columns that an operator adds replace input
columns of the same name; other columns are passed through or left out as its docstring says.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions travel to the executors with their code, so executors need not have this package.
register_pickle_by_value(sys.modules[__name__])
