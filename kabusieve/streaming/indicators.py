"""Price indicators kept current by a stream of fetches, from each company's recent prices.

Every micro-batch is one write: the new bars with their indicators, and each company's
last day and recent prices.  The next batch starts from that state alone, so no batch reads
a company's history, and a batch replayed after a failure leaves the same rows.

Prices count on the basis of the day they are judged on.  A split changes the stored recent
prices, never a written row.  Each window is summed by itself, so the way in which the input
is cut into batches doesn't change a result.  Missing prices and those that aren't finite
leave gaps: an indicator whose window holds one is null.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kabusieve.functions.windows import BLOCK, flatten_lists, spread_groups, windows
from kabusieve.schemas import QUOTE_FETCHES
from kabusieve.streaming.landing import read_landed
from kabusieve.streaming.quotes import new_bars

#: Prices kept per company: the longest window.
RECENT = 75

INDICATORS = ["ma5", "ma25", "ma75", "chg1", "chg5", "chg25", "vol20", "rsi14", "bb_upper", "bb_lower"]
OUTPUT = ["code", "trade_date", "close", *INDICATORS]
STATE = "code string, last_day date, recent array<double>"
ROWS = (f"code string, trade_date date, close double, {', '.join(f'{c} double' for c in INDICATORS)}, "
        "last_day date, recent array<double>")
STORED = pa.schema([("code", pa.string()), ("trade_date", pa.date32()), *((c, pa.float64()) for c in ["close", *INDICATORS]),
                    ("last_day", pa.date32()), ("recent", pa.list_(pa.float64()))])
FETCHED = ["fetch_id", "fetched_at", "code", "trade_date", "close", "adjustment_factor"]


def latest_indicators(prices: np.ndarray, places: np.ndarray) -> dict[str, np.ndarray]:
    """The indicators at ``places`` of ``prices``; NaN where a window has a gap."""
    def change(n):
        start = prices[places - n]
        return prices[places] / np.where(start == 0, np.nan, start) - 1

    moves = np.diff(windows(prices, places, 14), axis=1)
    gains, losses = np.maximum(moves, 0).sum(axis=1), np.maximum(-moves, 0).sum(axis=1)
    month = windows(prices, places, 24)
    middle, width = month.mean(axis=1), 2 * month.std(axis=1, ddof=1)
    return {
        "ma5": windows(prices, places, 4).mean(axis=1), "ma25": middle,
        "ma75": windows(prices, places, 74).mean(axis=1),
        "chg1": change(1), "chg5": change(5), "chg25": change(25),
        "vol20": windows(prices, places, 19).std(axis=1, ddof=1),
        "rsi14": 100 * gains / np.where(gains + losses == 0, np.nan, gains + losses),
        "bb_upper": middle + width, "bb_lower": middle - width}


def extend_companies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The new bars of many companies with their indicators, and a row without a day that holds each company's new state."""
    for batch in batches:
        company, bars = flatten_lists(batch["bars"])
        closes, factors = (bars.field(c).to_numpy(zero_copy_only=False) for c in ("close", "adjustment_factor"))
        factors = np.where(np.isnan(factors), 1.0, factors)
        # The last prices of each company, with gaps before its first one.
        recent = np.full((len(batch), RECENT), np.nan)
        known = pc.fill_null(pc.list_value_length(batch["recent"]), 0).to_numpy(zero_copy_only=False)
        recent[np.arange(RECENT) >= RECENT - known[:, None]] = batch["recent"].flatten().to_numpy(zero_copy_only=False)
        # Between two splits all prices of a company share one basis.
        starts = (np.diff(company, prepend=-1) != 0) | (factors != 1)
        prices, places = spread_groups(np.where(np.isfinite(closes), closes, np.nan), np.cumsum(starts) - 1, RECENT)
        first = np.flatnonzero(starts)
        last = np.append(first[1:], len(places))[:len(first)] - 1
        for c, factor, start, end in zip(company[first], factors[first], places[first], places[last] + 1):
            prices[start - RECENT:start] = recent[c] * factor
            recent[c] = prices[end - RECENT:end]
        for at in range(0, len(places), BLOCK):
            part = slice(at, at + BLOCK)
            yield _rows(code=batch["code"].take(pa.array(company[part])), trade_date=bars.field("trade_date")[part],
                        close=closes[part], **latest_indicators(prices, places[part]))
        ends = np.arange(0, recent.size + 1, RECENT, dtype="int32")
        yield _rows(code=batch["code"], last_day=batch["last_day"], recent=pa.ListArray.from_arrays(ends, recent.ravel()))


def _rows(**columns) -> pa.RecordBatch:
    """The given columns in the order of the stored ones; the others are null, and so are gaps in numbers."""
    size = len(columns["code"])
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type, from_pandas=True) if isinstance(columns.get(f.name), np.ndarray)
         else columns.get(f.name, pa.nulls(size, f.type)) for f in STORED], schema=STORED)


def add_bars(batch: DataFrame, batch_id: int, store: str) -> None:
    """Write a batch's bars that extend their company, with indicators, and the new state of all companies."""
    spark = batch.sparkSession
    state = (spark.read.schema(ROWS).parquet(f"{store}/batch_id={batch_id - 1}").where("recent is not null")
             .select("code", "last_day", "recent") if batch_id else spark.createDataFrame([], STATE))
    bars = new_bars(batch, state.select("code", "last_day"), ["close", "adjustment_factor"])
    days = bars.groupBy("code").agg(F.sort_array(F.collect_list(F.struct(
        "trade_date", "close", "adjustment_factor"))).alias("bars"))
    companies = days.join(state, "code", "full").withColumn(
        "last_day", F.coalesce(F.array_max("bars.trade_date"), "last_day"))
    companies.mapInArrow(extend_companies, ROWS).write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")


def start_indicators(spark: SparkSession, landing: str, store: str, checkpoint: str,
                     files_per_batch: int | None = None) -> StreamingQuery:
    """Process every landed fetch file not yet seen, then stop (``availableNow``)."""
    schema = type(QUOTE_FETCHES)([QUOTE_FETCHES[c] for c in FETCHED])
    stream = read_landed(spark, schema, landing, files_per_batch)
    return (stream.writeStream.foreachBatch(lambda df, batch_id: add_bars(df, batch_id, store))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_indicators(spark: SparkSession, store: str) -> DataFrame:
    """code, trade_date, close and the indicators of every bar written so far."""
    return spark.read.schema(f"{ROWS}, batch_id long").parquet(store).where("trade_date is not null").select(*OUTPUT)
