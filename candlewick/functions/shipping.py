"""Make task-side Python functions independent of how the package is installed.

Functions handed to ``applyInPandas``/``mapInPandas`` are normally pickled
by reference, which requires every executor to import this package. Modules
that define such functions register themselves here so their functions are
pickled by value; executors then only need numpy, pandas and pyarrow.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
