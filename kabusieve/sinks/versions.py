"""A quote store with versions: each load appears whole or not at all, and earlier versions stay readable.

Bars lie in folders that are never changed once written.  A manifest has one row
per version and names its folder; a version can be read from the moment that its
manifest file appears, which is one rename or upload.  A load that breaks off
leaves only a folder that no manifest names.

A load writes just the bars that it adds or revises, on top of its parent version.
``compact`` writes a version anew in one piece, so that reading it needs no others.
One writer at a time is assumed.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kabusieve.schemas import BAR_COLUMNS, QUOTES
from kabusieve.sinks.tables import table_exists, write_table

KEY = ["code", "trade_date"]
#: ``entry`` counts what was written to the manifest; of a version's rows the newest counts, and of all rows it names the
#: current version.  A version without ``parent`` is whole.
MANIFEST = ("entry long, version long, parent long, load_date date, bars long, added long, revised long, "
            "last_trade_date date, folder string")


class QuoteVersions:
    """The versions of the quote store at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _entries(self) -> list:
        """The manifest's rows, oldest first: one per load, so they fit the driver."""
        path = f"{self.root}/manifest"
        if not table_exists(self.spark, path):
            return []
        return sorted(self.spark.read.schema(MANIFEST).parquet(path).collect(), key=lambda e: e.entry)

    def versions(self) -> DataFrame:
        """One row per version: its number and load date, the bars it holds, adds and revises, and its last day."""
        newest = {e.version: e for e in self._entries()}
        return self.spark.createDataFrame(list(newest.values()), MANIFEST).drop("entry", "parent", "folder")

    def current(self) -> int | None:
        """The version that ``read`` gives by default, or None while there is none."""
        entries = self._entries()
        return entries[-1].version if entries else None

    def read(self, version: int | None = None) -> DataFrame:
        """The bars of a version, the current one by default."""
        entries = self._entries()
        newest = {e.version: e for e in entries}
        if version is None and entries:
            version = entries[-1].version
        if version is None:
            return self.spark.createDataFrame([], QUOTES)
        if version not in newest:
            raise ValueError(f"there is no version {version}")
        chain = {}
        while version is not None:
            chain.setdefault(newest[version].folder, []).append(version)
            version = newest[version].parent
        parts = [self.spark.read.parquet(f"{self.root}/{folder}").where(F.col("version").isin(numbers))
                 for folder, numbers in chain.items()]
        bars = parts[0]
        for part in parts[1:]:
            bars = bars.unionByName(part)
        if sum(map(len, chain.values())) > 1:
            bars = bars.groupBy(*KEY).agg(F.max(F.struct("version", *BAR_COLUMNS)).alias("bar")).select(*KEY, "bar.*")
        return bars.select(*KEY, *BAR_COLUMNS)

    def _write(self, bars: DataFrame) -> str:
        """Write bars with their ``version`` into a new folder and return its name."""
        folder = f"bars/{uuid.uuid4().hex}"
        write_table(bars.repartitionByRange("version", "trade_date", "code"), f"{self.root}/{folder}",
                    partition_by="version", sort_within=["version", "trade_date", "code"], mode="errorifexists")
        return folder

    def _publish(self, rows: list[tuple]) -> None:
        """Make versions visible: all rows are in one file, which appears in one step."""
        first = max((e.entry for e in self._entries()), default=0) + 1
        self.spark.createDataFrame([(first + n, *row) for n, row in enumerate(rows)], MANIFEST).coalesce(1).write.mode(
            "append").parquet(f"{self.root}/manifest")

    def load(self, fetches: DataFrame) -> None:
        """Add a version for each UTC day of ``fetches`` after the newest loaded day.

        A day's version has the latest fetched bar of each code and trading day.  Days
        that are loaded already change nothing, so a load can simply be run again.
        """
        entries = self._entries()
        parent = entries[-1].version if entries else None
        number = max((e.version for e in entries), default=0)
        fetched = fetches.withColumn("load_date", F.to_date(F.to_utc_timestamp("fetched_at", F.current_timezone())))
        if entries:
            fetched = fetched.where(F.col("load_date") > F.lit(max(e.load_date for e in entries)))
        days = [r.load_date for r in fetched.select("load_date").distinct().orderBy("load_date").collect()]
        if not days:
            return
        numbers = F.create_map(*[F.lit(x) for n, day in enumerate(days, number + 1) for x in (day, n)])
        bar = F.struct(*BAR_COLUMNS)
        daily = fetched.groupBy(*KEY, "load_date").agg(
            F.max(F.struct("fetched_at", "fetch_id", bar.alias("bar"))).alias("r")).select(
            *KEY, numbers[F.col("load_date")].cast("long").alias("version"), "r.bar")
        known = self.read(parent).select(*KEY, F.lit(0).cast("long").alias("version"), bar.alias("bar"))
        before = F.lag("bar").over(Window.partitionBy(*KEY).orderBy("version"))
        changed = daily.union(known).withColumn("before", before).where("version > 0 and not (before <=> bar)").select(
            "version", *KEY, "bar.*", F.col("before").isNotNull().alias("revises"))
        folder = self._write(changed)
        counts = {r.version: r for r in self.spark.read.parquet(f"{self.root}/{folder}").groupBy("version").agg(
            F.count_if("revises").alias("revised"), F.count_if(~F.col("revises")).alias("added"),
            F.max("trade_date").alias("last")).collect()}
        bars, last = next(((e.bars, e.last_trade_date) for e in reversed(entries)), (0, None))
        rows = []
        for version, day in enumerate(days, number + 1):
            found = counts.get(version)
            added, revised = (found.added, found.revised) if found else (0, 0)
            bars, last = bars + added, max(filter(None, (last, found and found.last)), default=None)
            rows.append((version, parent, day, bars, added, revised, last, folder))
            parent = version
        self._publish(rows)

    def replace(self, bars: DataFrame, load_date) -> None:
        """Add a version that holds exactly ``bars``, one per code and trading day, written in one piece."""
        entries = self._entries()
        version = max((e.version for e in entries), default=0) + 1
        self._publish([self._whole(bars, version, load_date, self.read())])

    def compact(self) -> None:
        """Write the current version anew in one piece; its number and content stay."""
        now = self._entries()[-1]
        folder = self._write(self.read().withColumn("version", F.lit(now.version)))
        self._publish([(now.version, None, now.load_date, now.bars, now.added, now.revised, now.last_trade_date, folder)])

    def restore(self, version: int) -> None:
        """Make an earlier version the current one again; later ones stay readable by their numbers."""
        chosen = {e.version: e for e in self._entries()}.get(version)
        if chosen is None:
            raise ValueError(f"there is no version {version}")
        self._publish([tuple(chosen)[1:]])

    def _whole(self, bars: DataFrame, version: int, load_date, before: DataFrame) -> tuple:
        folder = self._write(bars.withColumn("version", F.lit(version)))
        now = self.spark.read.parquet(f"{self.root}/{folder}").select(*KEY, F.struct(*BAR_COLUMNS).alias("now"))
        pairs = now.join(before.select(*KEY, F.struct(*BAR_COLUMNS).alias("old")), KEY, "left")
        total, added, revised, last = pairs.agg(
            F.count("*"), F.count_if(F.col("old").isNull()), F.count_if(F.col("old").isNotNull() & (F.col("old") != F.col("now"))),
            F.max("trade_date")).first()
        return version, None, load_date, total, added, revised, last, folder
