"""Oracle SQL (DuckDB dialect) for the quote jobs, used as test oracles."""

BARS = ("open, high, low, close, volume, turnover_value, adjustment_factor, "
        "adj_open, adj_high, adj_low, adj_close, adj_volume")

QUOTE_STORE_CTE = f"""
store AS (
  SELECT code, trade_date, {BARS} FROM (SELECT DISTINCT * FROM quote_fetches)
  QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""

QUOTE_STORE_SQL = f"WITH {QUOTE_STORE_CTE}\nSELECT * FROM store"

CUTOFF = "TIMESTAMPTZ '2025-12-01 00:00:00+00'"

DEDUPED_QUOTES_SQL = f"""
SELECT code, trade_date, {BARS}, source FROM (
  SELECT *, CASE WHEN fetched_at < {CUTOFF} THEN 'stored' ELSE 'incoming' END AS source
  FROM (SELECT DISTINCT * FROM quote_fetches))
QUALIFY row_number() OVER (PARTITION BY code, trade_date
                           ORDER BY source = 'stored' DESC, fetched_at DESC, fetch_id DESC) = 1"""

LAST_DATE_PER_CODE_SQL = """
SELECT code, max(trade_date) AS last_date, count(DISTINCT trade_date) AS bars
FROM quote_fetches GROUP BY code"""

ROWS_AFTER_LAST_DATE_SQL = f"""
WITH last AS (SELECT code, max(trade_date) AS d FROM quote_fetches WHERE fetched_at < {CUTOFF} GROUP BY code)
SELECT f.* FROM quote_fetches f JOIN last l ON f.code = l.code AND f.trade_date > l.d
WHERE f.fetched_at >= {CUTOFF}"""

BUSINESS_CTE = """
cal AS (
  SELECT CAST(d AS DATE) AS calendar_date FROM range(DATE '2022-11-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
),
biz AS (
  SELECT calendar_date, (isodow(calendar_date) < 6
          AND calendar_date NOT IN (SELECT holiday_date FROM holidays)) AS business FROM cal
),
latest AS (
  SELECT c.calendar_date,
         coalesce((SELECT max(b.calendar_date) FROM biz b WHERE b.business
                   AND b.calendar_date BETWEEN c.calendar_date - 29 AND c.calendar_date),
                  c.calendar_date) AS latest
  FROM cal c
)"""

IS_BUSINESS_DAY_SQL = f"""WITH {BUSINESS_CTE}
SELECT calendar_date, business FROM biz WHERE calendar_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'"""

LATEST_BUSINESS_DAY_SQL = f"""WITH {BUSINESS_CTE}
SELECT calendar_date, latest FROM latest WHERE calendar_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'"""

FRESHNESS_SQL = f"""WITH {BUSINESS_CTE},
lbd AS (SELECT latest FROM latest WHERE calendar_date = DATE '2025-12-30'),
per AS (SELECT code, max(trade_date) AS last_date FROM quote_fetches GROUP BY code
        UNION ALL SELECT NULL, max(trade_date) FROM quote_fetches)
SELECT code, last_date, (SELECT latest FROM lbd) AS latest_business_day,
       last_date >= (SELECT latest FROM lbd) AS fresh FROM per"""

INCREMENTAL_LOAD_SQL = f"""WITH {BUSINESS_CTE},
lbd AS (SELECT latest FROM latest WHERE calendar_date = DATE '2025-12-30'),
st AS (
  SELECT code, trade_date FROM quote_fetches WHERE fetched_at < {CUTOFF}
),
inc AS (
  SELECT code, trade_date, {BARS} FROM (SELECT DISTINCT * FROM quote_fetches WHERE fetched_at >= {CUTOFF})
  QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
last AS (SELECT code, max(trade_date) AS d FROM st GROUP BY code)
SELECT i.* FROM inc i JOIN last l ON i.code = l.code AND i.trade_date > l.d
WHERE (SELECT max(trade_date) FROM st) < (SELECT latest FROM lbd)"""

VALIDATE_QUOTES_SQL = """
SELECT DISTINCT fetch_id, code, trade_date, rule FROM (
  SELECT *, CASE
    WHEN coalesce((open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL) AND volume > 0, false)
      THEN 'missing_price'
    WHEN coalesce(low > high OR open < low OR open > high OR close < low OR close > high, false) THEN 'range'
    WHEN coalesce(open < 0, false) OR coalesce(high < 0, false) OR coalesce(low < 0, false)
      OR coalesce(close < 0, false) OR coalesce(volume < 0, false) OR coalesce(adj_open < 0, false)
      OR coalesce(adj_high < 0, false) OR coalesce(adj_low < 0, false) OR coalesce(adj_close < 0, false)
      OR coalesce(adj_volume < 0, false) THEN 'negative'
    WHEN isodow(trade_date) >= 6 THEN 'weekend' END AS rule
  FROM quote_fetches) WHERE rule IS NOT NULL"""

REFETCH_DIFFERENCES_SQL = f"""
SELECT code, trade_date, count(*) AS versions, count(DISTINCT volume) > 1 AS volume_changed,
       count(DISTINCT adj_close) > 1 AS adjusted_changed
FROM (SELECT DISTINCT code, trade_date, {BARS} FROM quote_fetches)
GROUP BY code, trade_date HAVING count(*) > 1"""

MISSING_TRADING_DAYS_SQL = f"""WITH {BUSINESS_CTE},
span AS (SELECT code, min(trade_date) AS a, max(trade_date) AS b FROM quote_fetches GROUP BY code)
SELECT s.code, b.calendar_date AS missing_date FROM span s JOIN biz b
  ON b.business AND b.calendar_date > s.a AND b.calendar_date < s.b
WHERE NOT EXISTS (SELECT 1 FROM quote_fetches f WHERE f.code = s.code AND f.trade_date = b.calendar_date)"""

DISTINCT_CODES_SQL = """
SELECT code, bool_or(s) AS in_statements, bool_or(q) AS in_quotes FROM (
  SELECT DISTINCT code, true AS s, false AS q FROM statements
  UNION ALL SELECT DISTINCT code, false, true FROM quote_fetches) WHERE code IS NOT NULL GROUP BY code"""

ORDERED_OUTPUT_SQL = f"""WITH {QUOTE_STORE_CTE}
SELECT row_number() OVER (ORDER BY trade_date, code) AS pos, code, trade_date FROM store"""

INDICATORS_SQL = f"""WITH {QUOTE_STORE_CTE},
p AS (SELECT code, trade_date, adj_close, adj_close - lag(adj_close) OVER w AS d FROM store
      WINDOW w AS (PARTITION BY code ORDER BY trade_date)),
g AS (SELECT *, CASE WHEN d > 0 THEN d WHEN d IS NOT NULL THEN 0 END AS gain,
             CASE WHEN d < 0 THEN -d WHEN d IS NOT NULL THEN 0 END AS loss FROM p)
SELECT code, trade_date, adj_close,
  CASE WHEN count(adj_close) OVER w5 = 5 THEN avg(adj_close) OVER w5 END AS ma5,
  CASE WHEN count(adj_close) OVER w25 = 25 THEN avg(adj_close) OVER w25 END AS ma25,
  CASE WHEN count(adj_close) OVER w75 = 75 THEN avg(adj_close) OVER w75 END AS ma75,
  adj_close / NULLIF(lag(adj_close, 1) OVER w, 0) - 1 AS chg1,
  adj_close / NULLIF(lag(adj_close, 5) OVER w, 0) - 1 AS chg5,
  adj_close / NULLIF(lag(adj_close, 25) OVER w, 0) - 1 AS chg25,
  CASE WHEN count(adj_close) OVER w20 = 20 THEN stddev_samp(adj_close) OVER w20 END AS vol20,
  CASE WHEN count(d) OVER w14 = 14 AND (avg(gain) OVER w14 + avg(loss) OVER w14) <> 0
       THEN 100 * avg(gain) OVER w14 / (avg(gain) OVER w14 + avg(loss) OVER w14) END AS rsi14,
  CASE WHEN count(adj_close) OVER w25 = 25 THEN avg(adj_close) OVER w25 + 2 * stddev_samp(adj_close) OVER w25 END
    AS bb_upper,
  CASE WHEN count(adj_close) OVER w25 = 25 THEN avg(adj_close) OVER w25 - 2 * stddev_samp(adj_close) OVER w25 END
    AS bb_lower
FROM g
WINDOW w AS (PARTITION BY code ORDER BY trade_date),
  w5 AS (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
  w14 AS (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
  w20 AS (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
  w25 AS (w ROWS BETWEEN 24 PRECEDING AND CURRENT ROW),
  w75 AS (w ROWS BETWEEN 74 PRECEDING AND CURRENT ROW)"""


def _pick(cols: str) -> str:
    return f"SELECT code, trade_date, {cols} FROM ({INDICATORS_SQL})"


MOVING_AVERAGES_SQL = _pick("adj_close, ma5, ma25, ma75")
PRICE_CHANGES_SQL = _pick("chg1, chg5, chg25")
VOLATILITY_SQL = _pick("vol20")
RSI_SQL = _pick("rsi14")
BOLLINGER_SQL = _pick("(bb_upper + bb_lower) / 2 AS middle, bb_upper AS upper, bb_lower AS lower")

UNION_ALL_SQL = """
SELECT 'fetches' AS source, code, trade_date, close, volume FROM quote_fetches"""

SECTOR_MOMENTUM_SQL = f"""
SELECT l.sector17_name AS sector, p.trade_date, count(*) AS companies, avg(p.chg25) AS mean_change
FROM ({PRICE_CHANGES_SQL}) p JOIN listed l USING (code)
WHERE p.chg25 IS NOT NULL GROUP BY l.sector17_name, p.trade_date"""

REPAIRED_QUOTES_SQL = """
WITH stored AS (
  SELECT * FROM (SELECT DISTINCT * FROM quote_fetches)
  QUALIFY row_number() OVER (PARTITION BY code, trade_date ORDER BY fetched_at, fetch_id) = 1),
factored AS (
  SELECT *, coalesce((SELECT product(l.adjustment_factor) FROM stored l
                      WHERE l.code = s.code AND l.trade_date > s.trade_date), 1) AS factor FROM stored s)
SELECT code, trade_date, open, high, low, close, volume, turnover_value, adjustment_factor, open * factor AS adj_open,
       high * factor AS adj_high, low * factor AS adj_low, close * factor AS adj_close, volume / nullif(factor, 0) AS adj_volume
FROM factored"""

QUOTE_STORE_VERSIONS_SQL = f"""
WITH r AS (SELECT *, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS load_date FROM quote_fetches),
days AS (SELECT load_date, row_number() OVER (ORDER BY load_date) AS version FROM (SELECT DISTINCT load_date FROM r)),
stored AS (SELECT version, code, trade_date, {BARS} FROM r JOIN days USING (load_date)
           QUALIFY row_number() OVER (PARTITION BY version, code, trade_date ORDER BY fetched_at DESC, fetch_id DESC) = 1),
steps AS (SELECT *, lag(version) OVER w AS before,
                 row({BARS}) IS DISTINCT FROM lag(row({BARS})) OVER w AS differs
          FROM stored WINDOW w AS (PARTITION BY code, trade_date ORDER BY version)),
counts AS (SELECT version, count(*) FILTER (before IS NULL) AS added, count(*) FILTER (before IS NOT NULL AND differs) AS revised,
                  max(trade_date) AS last_day FROM steps GROUP BY version)
SELECT version, load_date, CAST(sum(added) OVER (ORDER BY version) AS BIGINT) AS bars, added, revised,
       max(last_day) OVER (ORDER BY version) AS last_trade_date
FROM days JOIN counts USING (version)"""

DRAWDOWN_RECOVERIES_SQL = f"""
WITH {QUOTE_STORE_CTE},
p AS (SELECT code, trade_date AS d, adj_close AS price FROM store WHERE adj_close > 0),
h AS (SELECT *, max(price) OVER (PARTITION BY code ORDER BY d ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
             lead(price) OVER (PARTITION BY code ORDER BY d) AS next FROM p),
peaks AS (SELECT code, d, price, (SELECT min(q.d) FROM p q WHERE q.code = h.code AND q.d > h.d AND q.price >= h.price) AS back
          FROM h WHERE (before IS NULL OR price >= before) AND next < price)
SELECT k.code, k.d AS peak_date, k.price AS peak_price, arg_min(q.d, row(q.price, q.d)) AS low_date, min(q.price) AS low_price,
       k.back AS recovered_date, min(q.price) / k.price - 1 AS fall
FROM peaks k JOIN p q ON q.code = k.code AND q.d > k.d AND (k.back IS NULL OR q.d < k.back)
GROUP BY k.code, k.d, k.price, k.back HAVING min(q.price) <= 0.8 * k.price"""

PRICE_OUTLIERS_SQL = f"""
WITH {QUOTE_STORE_CTE},
m AS (SELECT code, trade_date, adj_close, median(adj_close) OVER near AS median_price, mad(adj_close) OVER near AS distance
      FROM store WHERE adj_close > 0
      WINDOW near AS (PARTITION BY code ORDER BY trade_date ROWS BETWEEN 12 PRECEDING AND 12 FOLLOWING)),
s AS (SELECT code, trade_date, adj_close, median_price, greatest(distance, 0.01 * median_price) AS spread FROM m)
SELECT *, 0.6745 * (adj_close - median_price) / spread AS score FROM s
WHERE abs(0.6745 * (adj_close - median_price) / spread) > 3.5"""
