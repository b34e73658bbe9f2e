"""Stored prices far away from those of the days around them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kabusieve.functions.windows import BLOCK, flatten_lists, spread_groups, windows

#: Prices looked at on either side of each one.
NEIGHBOURS = 12
#: Scores beyond this, up or down, are reported.
MAX_SCORE = 3.5
#: Makes a median distance comparable with a standard deviation of normally spread prices.
NORMAL_SCALE = 0.6745
#: The spread is at least this share of the median, so that steady prices aren't reported for small moves.
MIN_SPREAD = 0.01


def _middle(values: np.ndarray) -> np.ndarray:
    """Median of each row without its gaps: the middle value, or the mean of the two middle ones."""
    ordered, n, row = np.sort(values, axis=1), np.isfinite(values).sum(axis=1), np.arange(len(values))
    return (ordered[row, (n - 1) // 2] + ordered[row, n // 2]) / 2


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The outliers among the prices of many companies; each row holds one company's ``bars`` in the order of their days."""
    for batch in batches:
        company, bars = flatten_lists(batch["bars"])
        prices, places = spread_groups(bars.field("adj_close").to_numpy(), company, NEIGHBOURS)
        for at in range(0, len(places), BLOCK):
            own, near = prices[places[at:at + BLOCK]], windows(prices, places[at:at + BLOCK], NEIGHBOURS, NEIGHBOURS)
            median = _middle(near)
            spread = np.maximum(_middle(np.abs(near - median[:, None])), MIN_SPREAD * median)
            score = NORMAL_SCALE * (own - median) / spread
            far = np.flatnonzero(np.abs(score) > MAX_SCORE)
            yield pa.RecordBatch.from_arrays(
                [batch["code"].take(pa.array(company[at + far])), bars.field("trade_date").take(pa.array(at + far)),
                 *(pa.array(c[far]) for c in (own, median, spread, score))],
                ["code", "trade_date", "adj_close", "median_price", "spread", "score"])


def price_outliers(store: DataFrame) -> DataFrame:
    """Bars whose adjusted close is far from the median of the prices around it, measured in their usual distance.

    Missing prices and those of 0 or less are skipped.  Each window holds at most
    25 prices, so one ordered pass per company finds all scores.
    """
    prices = store.where((F.col("adj_close") > 0) & (F.col("adj_close") < float("inf")))
    companies = prices.groupBy("code").agg(F.sort_array(F.collect_list(F.struct("trade_date", "adj_close"))).alias("bars"))
    return companies.mapInArrow(
        _score, "code string, trade_date date, adj_close double, median_price double, spread double, score double")
