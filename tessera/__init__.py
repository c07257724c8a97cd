"""tessera: mark tables with a keyed ownership signature, on Spark.

The library hides a bit string in a table by moving a keyed selection of cells
to another member of a small group of interchangeable values, and recovers the
bits later from a suspect copy by voting.  Around that core it reads hosted data
set files, profiles and cleans tables, chooses columns, validates and repairs
records and measures how much marking distorted the data.  Every step is a
DataFrame transformation, so it runs unchanged from a laptop to a cluster.
"""

__version__ = "0.1.0"

import sys as _sys


def _ship_task_functions_by_value() -> None:
    """Send this package's task functions to Python workers by value.

    Functions handed to ``mapInPandas`` then run on executors whose Python
    path does not contain the package (a cluster, or a worker started from
    another folder).
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_task_functions_by_value()
