"""Key predicates and text normalisation for comparing user-entered values."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def is_key_complete(key: Iterable[str]) -> Column:
    """Check that every column in ``key`` is non-null. Empty strings are valid values."""
    return all_of(F.col(col_name).isNotNull() for col_name in key)


def normalise_text(col_name: str) -> Column:
    """Trim and lowercase a string column, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(col_name)), F.lit(""))
