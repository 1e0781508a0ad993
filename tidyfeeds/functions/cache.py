"""Column expressions built once per Spark context.

Every function call that builds a ``Column`` is a round trip to the JVM, and a
feed's tokenizer alone is a few hundred of them.  An expression that depends
only on column names and constants is an immutable, unresolved tree, so it is
built once per Spark context and reused by every plan that needs it.
"""

from __future__ import annotations

import functools

from pyspark import SparkContext


def _constant(value) -> bool:
    if isinstance(value, tuple):
        return all(_constant(v) for v in value)
    return isinstance(value, (str, int, float, bool, type(None)))


def per_context(fn):
    """Memoize ``fn`` (string and constant arguments only) per Spark context."""
    cache: dict = {}

    @functools.wraps(fn)
    def wrapper(*args):
        sc = SparkContext._active_spark_context
        if sc is None or not _constant(args):
            return fn(*args)
        key = (id(sc), args)
        hit = cache.get(key)
        if hit is None or hit[0] is not sc:
            hit = (sc, fn(*args))
            cache[key] = hit
        return hit[1]

    return wrapper
