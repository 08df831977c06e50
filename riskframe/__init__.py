"""Payment-risk analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``features`` and
``models`` the fitted components, ``sources`` readers and stores, ``plans`` and ``streaming`` end-to-end jobs, and
``queries`` predefined analyses over a directory of tables.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few NumPy kernels by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
