"""Reuse of unresolved column expressions within one Spark application.

Building a large cleaning expression costs hundreds of calls into the JVM.
The expressions are immutable and unresolved, so one built for a given
configuration can be used in any number of DataFrames of the same
SparkContext; a new context gets freshly built ones.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_context(fn):
    """Memoize ``fn`` by its (hashable) arguments and the active SparkContext."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        key = (id(SparkContext._active_spark_context),) + args
        if key not in cache:
            cache[key] = fn(*args)
        return cache[key]

    return wrapper
