"""Shipping of executor-side Python code.

Functions that run inside Python workers (Arrow UDFs, ``mapInArrow`` parsers)
are pickled by value together with their module, so executors need only
PySpark, pandas and PyArrow -- not an installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
