"""Landed market-data service responses.

Each response row keeps its raw JSON body.  Bodies are parsed with declared
schemas (never inferred), one per endpoint; a response is usable when it has
status 200 and its body is a complete JSON object holding an array under the
endpoint's key.  Unusable responses go to a rejects table instead of
silently dropping a company.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTED_ENDPOINT = "/listed/info"
STATEMENTS_ENDPOINT = "/fins/statements"
QUOTES_ENDPOINT = "/prices/daily_quotes"

# Endpoint -> key of the record array in its body.
RECORD_KEYS = {LISTED_ENDPOINT: "info", STATEMENTS_ENDPOINT: "statements", QUOTES_ENDPOINT: "daily_quotes"}

INFO_FIELDS = ["Date", "Code", "CompanyName", "CompanyNameEnglish", "Sector17Code",
               "Sector17CodeName", "MarketCode", "MarketCodeName"]

STATEMENT_FIELDS = [
    "DisclosedDate", "DisclosedTime", "LocalCode", "DisclosureNumber", "TypeOfDocument",
    "TypeOfCurrentPeriod", "CurrentPeriodStartDate", "CurrentPeriodEndDate",
    "CurrentFiscalYearStartDate", "CurrentFiscalYearEndDate", "NetSales", "OperatingProfit",
    "Profit", "EarningsPerShare", "TotalAssets", "Equity",
]

QUOTE_NUMBER_FIELDS = ["Open", "High", "Low", "Close", "Volume", "TurnoverValue", "AdjustmentFactor",
                       "AdjustmentOpen", "AdjustmentHigh", "AdjustmentLow", "AdjustmentClose",
                       "AdjustmentVolume"]


def _body_schema(key: str, fields: T.StructType) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(key, T.ArrayType(fields))]))


INFO_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in INFO_FIELDS])
STATEMENT_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in STATEMENT_FIELDS])
QUOTE_RECORD = T.StructType([T.StructField("Date", T.StringType()), T.StructField("Code", T.StringType())]
                            + [T.StructField(f, T.StringType()) for f in QUOTE_NUMBER_FIELDS])

BODY_SCHEMAS = {
    LISTED_ENDPOINT: _body_schema("info", INFO_RECORD),
    STATEMENTS_ENDPOINT: _body_schema("statements", STATEMENT_RECORD),
    QUOTES_ENDPOINT: _body_schema("daily_quotes", QUOTE_RECORD),
}

def _parse(endpoint: str) -> Column:
    """The body parsed with the endpoint's declared schema (one parse per row).

    It is read as the only element of an array, so that anything before or
    after the object makes it unreadable.  Fields are text, so a value of the
    wrong type doesn't cost the other records.
    """
    return F.from_json(F.concat(F.lit("["), "body", F.lit("]")), BODY_SCHEMAS[endpoint])


def _records(parsed: str, endpoint: str) -> Column:
    """The record array of a parsed body, null unless the body is well formed."""
    return F.when(F.size(parsed) == 1, F.col(parsed)[0][RECORD_KEYS[endpoint]])


def quarantine_bad_responses(responses: DataFrame) -> DataFrame:
    """request_id, endpoint, query, status, reason of every unusable response.

    Each body is parsed only with the schema of its own endpoint (the other
    branches are not evaluated); the reason is read from the parsed value.
    """
    endpoints = list(RECORD_KEYS)
    parsed = responses.select(
        "request_id", "endpoint", "query", "status", "body",
        *[F.when(F.col("endpoint") == ep, _parse(ep)).alias(f"_p{i}") for i, ep in enumerate(endpoints)])
    well_formed = F.lit(False)
    for i, ep in enumerate(endpoints):
        well_formed = well_formed | ((F.col("endpoint") == ep) & _records(f"_p{i}", ep).isNotNull())
    reason = (F.when(F.col("status").isNull() | F.col("body").isNull(), F.lit("no_response"))
              .when(F.col("status") != 200, F.lit("http_error"))
              .when(~F.coalesce(well_formed, F.lit(False)), F.lit("malformed")))
    return (parsed.select("request_id", "endpoint", "query", "status", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def collection_gaps(responses: DataFrame, listed: DataFrame) -> DataFrame:
    """Listed companies without any filing or quote response that holds records, and why.

    ``reason`` is ``not_requested``, ``failed`` (no usable response) or ``empty``
    (usable responses, all without records).  A request counts for the codes
    that its query names.
    """
    endpoints = [STATEMENTS_ENDPOINT, QUOTES_ENDPOINT]
    found = F.lit(None).cast("int")
    for endpoint in endpoints:
        found = F.when(F.col("endpoint") == endpoint, F.size(_records("_" + RECORD_KEYS[endpoint], endpoint))).otherwise(found)
    named = F.filter(F.split("query", "&"), lambda part: part.startswith("code="))
    parsed = responses.where(F.col("endpoint").isin(endpoints)).select(
        "endpoint", "status", "requested_at", F.array_distinct(named).alias("_codes"),
        *[F.when(F.col("endpoint") == e, _parse(e)).alias("_" + RECORD_KEYS[e]) for e in endpoints])
    # Records found in a usable response; null for an unusable one.
    records = F.when((F.col("status") == 200) & (found >= 0), found)
    requests = parsed.select("endpoint", "requested_at", records.alias("_records"), F.explode("_codes").alias("_code")).groupBy(
        F.substr("_code", F.lit(len("code=") + 1)).alias("code"), "endpoint").agg(
        F.max("_records").alias("_most"), F.count(F.lit(1)).alias("attempts"), F.max("requested_at").alias("last_requested_at"))
    wanted = listed.select("code").distinct().withColumn("endpoint", F.explode(F.array(*[F.lit(e) for e in endpoints])))
    reason = (F.when(F.col("attempts").isNull(), "not_requested").when(F.col("_most").isNull(), "failed")
              .when(F.col("_most") == 0, "empty"))
    return (wanted.join(requests, ["code", "endpoint"], "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("code", "endpoint", "reason", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_requested_at"))


def usable_records(responses: DataFrame, endpoint: str) -> DataFrame:
    """One row per record of the usable responses of one endpoint (columns: request_id, query, r)."""
    stamps = [c for c in ("requested_at",) if c in responses.columns]
    picked = responses.where((F.col("endpoint") == endpoint) & (F.col("status") == 200)
                             & F.col("body").isNotNull())
    parsed = picked.select("request_id", "query", *stamps, _parse(endpoint).alias("_p"))
    # A malformed body explodes to nothing; referencing the records once keeps
    # the parse from being repeated for a separate null filter.
    return parsed.select("request_id", "query", *stamps,
                         F.explode(F.coalesce(_records("_p", endpoint), F.array())).alias("r"))


def _date(c: Column) -> Column:
    return F.when(c != "", F.try_to_date(c))


def listed_records(responses: DataFrame) -> DataFrame:
    """Company rows of usable listing responses, with the listing date of the request."""
    recs = usable_records(responses, LISTED_ENDPOINT)
    listing_date = F.try_to_date(F.regexp_extract("query", r"(?:^|&)date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1))
    return recs.select(
        listing_date.alias("listing_date"),
        F.col("r.Code").alias("code"), F.col("r.CompanyName").alias("company_name"),
        F.col("r.CompanyNameEnglish").alias("company_name_en"),
        F.col("r.Sector17Code").alias("sector17_code"),
        F.col("r.Sector17CodeName").alias("sector17_name"),
        F.col("r.MarketCode").alias("market_code"), F.col("r.MarketCodeName").alias("market_name"),
        _date(F.col("r.Date")).alias("info_date"))


def collect_listed(responses: DataFrame, current: DataFrame) -> DataFrame:
    """The company dimension from the newest listing date that holds any company.

    When no listing date holds a record the current dimension is kept, so an
    empty response never wipes the dimension.
    """
    recs = listed_records(responses).where(F.col("code").isNotNull())
    newest = recs.select(F.max("listing_date")).scalar()
    fresh = (recs.where(F.col("listing_date") == newest).drop("listing_date")
             .dropDuplicates(["code"]))
    kept = current.where(newest.isNull()).select(*fresh.columns)
    return fresh.unionByName(kept)


STATEMENT_COLUMNS = [
    ("disclosure_no", lambda r: F.col(f"{r}.DisclosureNumber").try_cast("long")),
    ("disclosed_date", lambda r: _date(F.col(f"{r}.DisclosedDate"))),
    ("disclosed_time", lambda r: F.when(F.col(f"{r}.DisclosedTime") != "", F.col(f"{r}.DisclosedTime"))),
    ("code", lambda r: F.col(f"{r}.LocalCode")),
    ("doc_type", lambda r: F.col(f"{r}.TypeOfDocument")),
    ("period_type", lambda r: F.col(f"{r}.TypeOfCurrentPeriod")),
    ("period_start", lambda r: _date(F.col(f"{r}.CurrentPeriodStartDate"))),
    ("period_end", lambda r: _date(F.col(f"{r}.CurrentPeriodEndDate"))),
    ("fiscal_year_start", lambda r: _date(F.col(f"{r}.CurrentFiscalYearStartDate"))),
    ("fiscal_year_end", lambda r: _date(F.col(f"{r}.CurrentFiscalYearEndDate"))),
    ("net_sales", lambda r: F.col(f"{r}.NetSales")),
    ("operating_profit", lambda r: F.col(f"{r}.OperatingProfit")),
    ("profit", lambda r: F.col(f"{r}.Profit")),
    ("eps", lambda r: F.col(f"{r}.EarningsPerShare")),
    ("total_assets", lambda r: F.col(f"{r}.TotalAssets")),
    ("equity", lambda r: F.col(f"{r}.Equity")),
]


def fetched_filings(responses: DataFrame) -> DataFrame:
    """Filing rows (statements columns) of every usable statement response, distinct."""
    recs = usable_records(responses, STATEMENTS_ENDPOINT)
    return recs.select(*[f("r").alias(name) for name, f in STATEMENT_COLUMNS]).distinct()


def collect_statements(responses: DataFrame, listed: DataFrame) -> DataFrame:
    """Filings of listed companies from usable statement responses."""
    return fetched_filings(responses).join(listed.select("code"), "code", "left_semi").select(
        *[name for name, _ in STATEMENT_COLUMNS])


def fetched_bars(responses: DataFrame, *request_columns) -> DataFrame:
    """Bar rows (quote store columns) of every usable quote response, repeats kept.

    ``request_columns`` tell which request each came from.
    """
    recs = usable_records(responses, QUOTES_ENDPOINT)
    names = ["open", "high", "low", "close", "volume", "turnover_value", "adjustment_factor",
             "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume"]
    return recs.select(*request_columns, F.col("r.Code").alias("code"), _date(F.col("r.Date")).alias("trade_date"),
                       *[F.col(f"r.{f}").try_cast("double").alias(n) for f, n in zip(QUOTE_NUMBER_FIELDS, names)])


def collect_quotes(responses: DataFrame, listed: DataFrame) -> DataFrame:
    """Distinct bars of listed companies from usable quote responses."""
    bars = fetched_bars(responses)
    return bars.join(listed.select("code"), "code", "left_semi").select(*bars.columns).distinct()


def refresh_statements(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert fetched filings into stored ones by disclosure_no; fetched values win."""
    cols = [name for name, _ in STATEMENT_COLUMNS]
    rest = [c for c in cols if c != "disclosure_no"]
    both = (stored.select(F.lit(0).alias("_src"), *cols)
            .unionByName(fetched_filings(responses).select(F.lit(1).alias("_src"), *cols)))
    best = both.groupBy("disclosure_no").agg(
        F.max(F.struct("_src", *[F.col(c).alias(c) for c in rest])).alias("_r"))
    return best.select("disclosure_no", *[F.col(f"_r.{c}").alias(c) for c in rest])
