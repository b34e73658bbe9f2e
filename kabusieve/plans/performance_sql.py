"""Reference SQL (DuckDB dialect) for the jobs over quotes and filings together."""

from kabusieve.plans.market_sql import QUOTE_STORE_CTE

_EPS = r"""CASE WHEN regexp_full_match(trim(eps), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  THEN coalesce(TRY_CAST(trim(eps) AS DOUBLE), 0) ELSE 0 END"""

VALUATION_HISTORY_SQL = f"""WITH {QUOTE_STORE_CTE},
reports AS (SELECT DISTINCT disclosure_no, code, disclosed_date, period_end, {_EPS} AS eps FROM statements
            WHERE doc_type = 'FYFinancialStatements_Consolidated_JP'),
valued AS (
  SELECT b.code, b.trade_date, b.close, r.period_end, r.eps * coalesce((
           SELECT product(s.adjustment_factor) FROM store s
           WHERE s.code = b.code AND s.trade_date > r.disclosed_date AND s.trade_date <= b.trade_date), 1) AS eps
  FROM store b LEFT JOIN reports r ON r.code = b.code AND r.disclosed_date < b.trade_date
  WHERE b.close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY b.code, b.trade_date
                             ORDER BY r.period_end DESC NULLS LAST, r.disclosure_no DESC NULLS LAST) = 1)
SELECT *, CASE WHEN eps > 0 THEN close / eps END AS per FROM valued"""

EARNINGS_REACTIONS_SQL = f"""WITH {QUOTE_STORE_CTE},
priced AS (SELECT code, trade_date, adj_close FROM store WHERE adj_close IS NOT NULL),
filings AS (SELECT DISTINCT disclosure_no, code, disclosed_date, period_type, period_end FROM statements
            WHERE contains(doc_type, 'FinancialStatements_Consolidated_JP')),
dated AS (
  SELECT f.*, (SELECT max(trade_date) FROM priced p WHERE p.code = f.code AND p.trade_date < f.disclosed_date) AS date_before,
         (SELECT min(trade_date) FROM priced p WHERE p.code = f.code AND p.trade_date > f.disclosed_date) AS date_after
  FROM filings f),
changed AS (
  SELECT d.*, a.adj_close / nullif(b.adj_close, 0) - 1 AS price_change, y.adj_close / nullif(x.adj_close, 0) - 1 AS benchmark_change
  FROM dated d JOIN priced b ON b.code = d.code AND b.trade_date = date_before
  JOIN priced a ON a.code = d.code AND a.trade_date = date_after
  LEFT JOIN priced x ON x.code = '9990000' AND x.trade_date = date_before
  LEFT JOIN priced y ON y.code = '9990000' AND y.trade_date = date_after)
SELECT disclosure_no, code, disclosed_date, period_type, period_end, date_before, date_after, price_change, benchmark_change,
       price_change - benchmark_change AS excess FROM changed"""
