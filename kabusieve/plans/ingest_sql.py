"""Oracle SQL (DuckDB dialect) for the landed-response jobs, used as test oracles."""

_KEY = ("CASE endpoint WHEN '/listed/info' THEN 'info' WHEN '/fins/statements' THEN 'statements' "
        "WHEN '/prices/daily_quotes' THEN 'daily_quotes' END")


def _usable(key: str) -> str:
    return (f"status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' "
            f"AND json_type(json_extract(body, '$.{key}')) = 'ARRAY'")


QUARANTINE_SQL = f"""
SELECT request_id, endpoint, query, status, reason FROM (
  SELECT *, CASE
    WHEN status IS NULL OR body IS NULL THEN 'no_response'
    WHEN status <> 200 THEN 'http_error'
    WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT'
         OR coalesce(json_type(json_extract(body, '$.' || {_KEY})), '') <> 'ARRAY' THEN 'malformed'
  END AS reason
  FROM api_responses)
WHERE reason IS NOT NULL"""

_QUOTE_FIELDS = ["Open", "High", "Low", "Close", "Volume", "TurnoverValue", "AdjustmentFactor",
                 "AdjustmentOpen", "AdjustmentHigh", "AdjustmentLow", "AdjustmentClose", "AdjustmentVolume"]
_QUOTE_NAMES = ["open", "high", "low", "close", "volume", "turnover_value", "adjustment_factor",
                "adj_open", "adj_high", "adj_low", "adj_close", "adj_volume"]
_QUOTE_TYPE = "[{" + ", ".join(['"Date": "VARCHAR"', '"Code": "VARCHAR"'] +
                               [f'"{f}": "DOUBLE"' for f in _QUOTE_FIELDS]) + "}]"

LANDED_BARS_CTE = f"""
bars AS (
  SELECT q.Code AS code, TRY_CAST(NULLIF(q.Date, '') AS DATE) AS trade_date,
         {", ".join(f"q.{f} AS {n}" for f, n in zip(_QUOTE_FIELDS, _QUOTE_NAMES))}
  FROM (SELECT unnest(from_json(json_extract(body, '$.daily_quotes'), '{_QUOTE_TYPE}')) AS q
        FROM api_responses WHERE endpoint = '/prices/daily_quotes' AND {_usable('daily_quotes')})
)"""

COLLECT_QUOTES_SQL = f"""WITH {LANDED_BARS_CTE}
SELECT DISTINCT * FROM bars WHERE code IN (SELECT code FROM listed)"""

APPENDED_BATCHES_SQL = f"""WITH {LANDED_BARS_CTE}
SELECT 'fetches' AS source, code, trade_date, close, volume FROM quote_fetches
UNION ALL SELECT 'responses', code, trade_date, close, volume FROM bars"""

_STATEMENT_FIELDS = [
    "DisclosedDate", "DisclosedTime", "LocalCode", "DisclosureNumber", "TypeOfDocument",
    "TypeOfCurrentPeriod", "CurrentPeriodStartDate", "CurrentPeriodEndDate",
    "CurrentFiscalYearStartDate", "CurrentFiscalYearEndDate", "NetSales", "OperatingProfit",
    "Profit", "EarningsPerShare", "TotalAssets", "Equity"]
_STATEMENT_TYPE = "[{" + ", ".join(f'"{f}": "VARCHAR"' for f in _STATEMENT_FIELDS) + "}]"

FETCHED_FILINGS_CTE = f"""
fetched AS (
  SELECT DISTINCT
    TRY_CAST(s.DisclosureNumber AS BIGINT) AS disclosure_no,
    TRY_CAST(NULLIF(s.DisclosedDate, '') AS DATE) AS disclosed_date,
    NULLIF(s.DisclosedTime, '') AS disclosed_time,
    s.LocalCode AS code, s.TypeOfDocument AS doc_type, s.TypeOfCurrentPeriod AS period_type,
    TRY_CAST(NULLIF(s.CurrentPeriodStartDate, '') AS DATE) AS period_start,
    TRY_CAST(NULLIF(s.CurrentPeriodEndDate, '') AS DATE) AS period_end,
    TRY_CAST(NULLIF(s.CurrentFiscalYearStartDate, '') AS DATE) AS fiscal_year_start,
    TRY_CAST(NULLIF(s.CurrentFiscalYearEndDate, '') AS DATE) AS fiscal_year_end,
    s.NetSales AS net_sales, s.OperatingProfit AS operating_profit, s.Profit AS profit,
    s.EarningsPerShare AS eps, s.TotalAssets AS total_assets, s.Equity AS equity
  FROM (SELECT unnest(from_json(json_extract(body, '$.statements'), '{_STATEMENT_TYPE}')) AS s
        FROM api_responses WHERE endpoint = '/fins/statements' AND {_usable('statements')})
)"""

COLLECT_STATEMENTS_SQL = f"""WITH {FETCHED_FILINGS_CTE}
SELECT * FROM fetched WHERE code IN (SELECT code FROM listed)"""

STATEMENTS_UPSERT_SQL = f"""WITH {FETCHED_FILINGS_CTE}
SELECT * EXCLUDE (src) FROM (
  SELECT 1 AS src, * FROM fetched
  UNION ALL SELECT 0, * FROM (SELECT DISTINCT * FROM statements))
QUALIFY row_number() OVER (PARTITION BY disclosure_no ORDER BY src DESC) = 1"""

_INFO_FIELDS = ["Date", "Code", "CompanyName", "CompanyNameEnglish", "Sector17Code", "Sector17CodeName",
                "MarketCode", "MarketCodeName"]
_INFO_TYPE = "[{" + ", ".join(f'"{f}": "VARCHAR"' for f in _INFO_FIELDS) + "}]"

COLLECT_LISTED_SQL = f"""
WITH recs AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(query, '(^|&)date=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 2), '') AS DATE)
           AS listing_date, i
  FROM (SELECT query, unnest(from_json(json_extract(body, '$.info'), '{_INFO_TYPE}')) AS i
        FROM api_responses WHERE endpoint = '/listed/info' AND {_usable('info')})
  WHERE i.Code IS NOT NULL
),
newest AS (SELECT max(listing_date) AS d FROM recs)
SELECT DISTINCT ON (code) * FROM (
  SELECT i.Code AS code, i.CompanyName AS company_name, i.CompanyNameEnglish AS company_name_en,
         i.Sector17Code AS sector17_code, i.Sector17CodeName AS sector17_name, i.MarketCode AS market_code,
         i.MarketCodeName AS market_name, TRY_CAST(NULLIF(i.Date, '') AS DATE) AS info_date
  FROM recs WHERE listing_date = (SELECT d FROM newest))
UNION ALL SELECT * FROM listed WHERE (SELECT d FROM newest) IS NULL"""

COLLECTION_GAPS_SQL = f"""
WITH requests AS (
  SELECT endpoint, requested_at, string_split(query, '&') AS parts,
         CASE WHEN endpoint = '/fins/statements' AND {_usable('statements')} THEN json_array_length(body, '$.statements')
              WHEN endpoint = '/prices/daily_quotes' AND {_usable('daily_quotes')} THEN json_array_length(body, '$.daily_quotes')
         END AS records
  FROM api_responses),
wanted AS (SELECT DISTINCT code, endpoint FROM listed, (VALUES ('/fins/statements'), ('/prices/daily_quotes')) e(endpoint)),
found AS (
  SELECT w.code, w.endpoint, count(r.endpoint) AS attempts, max(r.records) AS most, max(r.requested_at) AS last_requested_at
  FROM wanted w LEFT JOIN requests r ON r.endpoint = w.endpoint AND list_contains(r.parts, 'code=' || w.code)
  GROUP BY ALL)
SELECT code, endpoint, CASE WHEN attempts = 0 THEN 'not_requested' WHEN most IS NULL THEN 'failed' ELSE 'empty' END AS reason,
       attempts, last_requested_at
FROM found WHERE most IS NULL OR most = 0"""
