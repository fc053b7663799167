"""Serialise the Python helpers that run on executors along with their tasks."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def shipped(function: Callable, *helpers: Callable) -> Callable:
    """Register a function's module for pickling by value, so executors do not need this package.

    ``helpers`` are the functions it calls from other modules, which are registered too.
    """
    for func in (function, *helpers):
        cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    return function
