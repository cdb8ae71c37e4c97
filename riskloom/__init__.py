"""riskloom — credit-risk development and monitoring analytics on Spark.

Every operator is a DataFrame-to-DataFrame function: the heavy lifting
(scans, joins, aggregations, windows) stays in Spark's optimiser and
code-generated execution, and only bounded results (per-variable tables,
k x k matrices, one-row statistics) are ever small.
"""

__version__ = "0.1.0"

import sys as _sys

# Ship the package's code with any UDF or stateful function it defines, so
# executors do not need an installed copy of the package.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass
