"""kindred: find the authors in large Q&A and forum archives who write about what a target text describes.

The package is a set of DataFrame-to-DataFrame operators (``kindred.operators``), column
expressions (``kindred.functions``), readers and writers (``kindred.sources``), batch jobs
that read the archive tables and return result DataFrames (``kindred.plans``) and Structured
Streaming jobs (``kindred.streaming``). Everything runs as Spark SQL / DataFrame plans; the
Python that runs inside tasks decodes compressed dumps, compares authors block by block, infers
topics and keeps a stream's state.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Functions travel to the executors with their code, so executors need not have this package.
register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
