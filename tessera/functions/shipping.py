"""Ship worker-side code with the tasks that use it.

Functions that run in Python workers (Arrow and pandas batch functions) are pickled by value,
so executors need numpy, pandas and pyarrow but not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
