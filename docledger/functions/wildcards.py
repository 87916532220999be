"""Equi-join keys that treat null as a wildcard: values match if equal or if either is null.

One side is aggregated by the keys from :func:`index_keys_for`. The other side joins on the keys
from :func:`lookup_keys_for`, which finds every match exactly once.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, concat, isnull, lit, when

WILDCARD_KEY = "every"
_NULL_KEY = "unstated"


def index_keys_for(column_name: str) -> Column:
    """Return a row's two index keys: :data:`WILDCARD_KEY` and the key for its own value."""
    return array(lit(WILDCARD_KEY), coalesce(_exact_key(column_name), lit(_NULL_KEY)))


def lookup_keys_for(column_name: str) -> Column:
    """Return the keys to look up: the wildcard key for null, otherwise the exact and null keys."""
    exact_or_null = array(_exact_key(column_name), lit(_NULL_KEY))
    return when(isnull(column_name), array(lit(WILDCARD_KEY))).otherwise(exact_or_null)


def _exact_key(column_name: str) -> Column:
    return concat(lit("="), column_name)
