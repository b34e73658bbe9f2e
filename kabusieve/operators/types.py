"""Compact integer storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Candidate integer types, smallest first, with the range each holds.
INTEGER_TYPES = [
    (T.ByteType(), -(2 ** 7), 2 ** 7 - 1),
    (T.ShortType(), -(2 ** 15), 2 ** 15 - 1),
    (T.IntegerType(), -(2 ** 31), 2 ** 31 - 1),
]

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def narrowest_types(df: DataFrame) -> dict:
    """column -> smallest integer type holding its whole range (all-null columns omitted).

    One aggregate computes every column's min and max; only those two numbers
    per column reach the driver, to choose the column types.
    """
    cols = [f.name for f in df.schema if isinstance(f.dataType, _INTEGRAL)]
    if not cols:
        return {}
    aggs = [F.min(c).alias(f"min_{i}") for i, c in enumerate(cols)] + \
           [F.max(c).alias(f"max_{i}") for i, c in enumerate(cols)]
    bounds = df.agg(*aggs).first()
    chosen = {}
    for i, c in enumerate(cols):
        lo, hi = bounds[f"min_{i}"], bounds[f"max_{i}"]
        if lo is None:
            continue
        for t, tmin, tmax in INTEGER_TYPES:
            if tmin <= lo and hi <= tmax:
                chosen[c] = t
                break
        else:
            chosen[c] = T.LongType()
    return chosen


def narrow_integers(df: DataFrame) -> DataFrame:
    """Cast each integer column to the smallest integer type that holds its range."""
    types = narrowest_types(df)
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
