"""Bounded samples of labelled rows for fitting small models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def bounded_sample_each(labelled: DataFrame, by: str, rows: int) -> DataFrame:
    """About ``rows`` rows at most for each value of the column ``by``, which isn't null.

    Values with fewer rows keep all of them, however many rows the others have.
    The values are counted first and broadcast, so no row of ``labelled`` moves.
    """
    counts = labelled.groupBy(F.col(by).alias("_value")).agg((rows / F.count("*")).alias("_share"))
    place = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in labelled.columns)), F.lit(STEPS))
    return labelled.join(F.broadcast(counts), F.col(by) == F.col("_value")).where(
        place < F.col("_share") * STEPS).select(*labelled.columns)


def bounded_sample(labelled: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``labelled`` at most, chosen by a hash of their values.

    The same rows are chosen whenever the input is the same, however it is
    partitioned.  Smaller inputs stay whole.
    """
    share = rows / max(labelled.count(), 1)
    return labelled if share >= 1 else labelled.where(
        F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in labelled.columns)), F.lit(STEPS)) < int(share * STEPS))
