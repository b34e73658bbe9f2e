"""Oracle SQL (DuckDB dialect) for the statement jobs, used as test oracles.

Each constant states in plain SQL what the matching job in
``kabusieve.plans.fundamentals`` returns, over views named after the stored
tables.  Shared steps are written once as CTE text and composed.
"""


def _num(col: str) -> str:
    """Numeric text to double, unreadable values to 0.0."""
    t = f"trim({col})"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) ELSE 0.0 END)")


RESOLVED_CTE = """
periods AS (
  SELECT DISTINCT * FROM statements
  WHERE contains(doc_type, 'FinancialStatements_Consolidated_JP') AND disclosure_no IS NOT NULL
),
q AS (
  SELECT * FROM periods
  QUALIFY row_number() OVER (PARTITION BY code, period_end ORDER BY disclosure_no DESC) = 1
),
a AS (
  SELECT * FROM periods WHERE doc_type = 'FYFinancialStatements_Consolidated_JP'
  QUALIFY row_number() OVER (PARTITION BY code, period_end ORDER BY disclosure_no DESC) = 1
)"""

SERIES_CTE = RESOLVED_CTE + f""",
ea AS (
  SELECT disclosed_date, code, period_start, period_end, fiscal_year_start, eps,
         lag(eps) OVER w AS eps_prev, eps / NULLIF(lag(eps) OVER w, 0) - 1 AS eps_growth,
         eps - lag(eps) OVER w AS eps_diff
  FROM (SELECT * REPLACE ({_num('eps')} AS eps) FROM a)
  WINDOW w AS (PARTITION BY code ORDER BY period_end)
),
eq AS (
  SELECT disclosed_date, code, period_type, period_start, period_end, fiscal_year_start, eps,
         lag(eps) OVER w AS eps_prev, eps / NULLIF(lag(eps) OVER w, 0) - 1 AS eps_growth,
         eps - lag(eps) OVER w AS eps_diff
  FROM (SELECT * REPLACE ({_num('eps')} AS eps) FROM q)
  WINDOW w AS (PARTITION BY code ORDER BY period_end)
),
sa AS (
  SELECT disclosed_date, code, period_start, period_end, fiscal_year_start, sales,
         lag(sales) OVER w AS sales_prev, sales / NULLIF(lag(sales) OVER w, 0) - 1 AS sales_growth,
         sales - lag(sales) OVER w AS sales_diff
  FROM (SELECT *, {_num('net_sales')} AS sales FROM a)
  WINDOW w AS (PARTITION BY code ORDER BY period_end)
),
dq AS (
  SELECT disclosed_date, code, period_type, period_start, period_end, fiscal_year_start, ytd,
         CASE WHEN period_type = '1Q' THEN ytd ELSE ytd - lag(ytd) OVER w END AS quarter_sales
  FROM (SELECT *, {_num('net_sales')} AS ytd FROM q)
  WINDOW w AS (PARTITION BY code ORDER BY period_end)
),
sq AS (
  SELECT disclosed_date, code, period_type, period_start, period_end, fiscal_year_start, ytd,
         quarter_sales, lag(quarter_sales) OVER w AS sales_prev,
         quarter_sales / NULLIF(lag(quarter_sales) OVER w, 0) - 1 AS sales_growth,
         quarter_sales - lag(quarter_sales) OVER w AS sales_diff
  FROM dq WINDOW w AS (PARTITION BY code ORDER BY period_end)
),
ro AS (
  SELECT disclosed_date, code, period_start, period_end, profit, equity, profit / NULLIF(equity, 0) AS roe
  FROM (SELECT disclosed_date, code, period_start, period_end,
               {_num('profit')} AS profit, {_num('equity')} AS equity FROM a)
),
kept AS (
  SELECT 'eps_annual' AS series, code, period_end, eps AS value, eps_growth AS growth, eps_diff AS diff FROM ea
  UNION ALL SELECT 'eps_quarter', code, period_end, eps, eps_growth, eps_diff FROM eq
  UNION ALL SELECT 'sales_quarter', code, period_end, quarter_sales, sales_growth, sales_diff FROM sq
),
last3 AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY series, code ORDER BY period_end DESC) AS INTEGER) AS recency
  FROM kept QUALIFY recency <= 3
),
s_ea AS (
  SELECT code, min(value) AS min_eps, min(growth) AS min_growth, max(period_end) AS latest_period_end
  FROM last3 WHERE series = 'eps_annual' GROUP BY code
  HAVING min(value) > 0 AND min(growth) > 0.25
),
acc AS (
  SELECT code, bool_and(diff IS NOT NULL AND (recency = max_rec OR diff > prev_diff)) AS accelerating
  FROM (SELECT *, max(recency) OVER (PARTITION BY code) AS max_rec,
               lag(diff) OVER (PARTITION BY code ORDER BY period_end) AS prev_diff
        FROM last3 WHERE series = 'eps_quarter')
  GROUP BY code
),
s_eq AS (
  SELECT l.code, min(value) AS min_eps, min(growth) AS min_growth, max(period_end) AS latest_period_end
  FROM last3 l JOIN acc USING (code) WHERE series = 'eps_quarter' AND acc.accelerating
  GROUP BY l.code HAVING min(value) > 0 AND min(growth) > 0.25
),
s_sa AS (
  SELECT code, min(growth) AS min_growth, max(CASE WHEN recency = 1 THEN growth END) AS latest_growth
  FROM last3 WHERE series = 'sales_quarter' GROUP BY code
  HAVING coalesce(min(growth) > 0, false) OR coalesce(max(CASE WHEN recency = 1 THEN growth END) > 0.25, false)
),
s_ro AS (
  SELECT code, roe, period_end FROM ro
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY period_end DESC) = 1
),
s_ro_pass AS (SELECT * FROM s_ro WHERE roe IS NOT NULL AND roe > 0.15),
screen AS (
  SELECT code, CASE WHEN code IN (SELECT code FROM s_sa) AND code IN (SELECT code FROM s_ro_pass)
                    THEN 'all' ELSE 'eps_only' END AS tier
  FROM s_ea JOIN s_eq USING (code)
),
lm AS (
  SELECT series, code, value, growth, period_end FROM (
    SELECT 'eps_annual' AS series, code, eps AS value, eps_growth AS growth, period_end FROM ea
    UNION ALL SELECT 'eps_quarter', code, eps, eps_growth, period_end FROM eq
    UNION ALL SELECT 'sales_annual', code, sales, sales_growth, period_end FROM sa
    UNION ALL SELECT 'sales_quarter', code, quarter_sales, sales_growth, period_end FROM sq
    UNION ALL SELECT 'roe', code, roe, NULL, period_end FROM ro)
  QUALIFY row_number() OVER (PARTITION BY series, code ORDER BY period_end DESC) = 1
),
wide AS (
  SELECT code,
    max(CASE WHEN series = 'eps_annual' THEN value END) AS eps_annual,
    max(CASE WHEN series = 'eps_annual' THEN growth END) AS eps_annual_growth,
    max(CASE WHEN series = 'eps_annual' THEN period_end END) AS eps_annual_date,
    max(CASE WHEN series = 'eps_quarter' THEN value END) AS eps_quarter,
    max(CASE WHEN series = 'eps_quarter' THEN growth END) AS eps_quarter_growth,
    max(CASE WHEN series = 'eps_quarter' THEN period_end END) AS eps_quarter_date,
    max(CASE WHEN series = 'sales_annual' THEN value END) AS sales_annual,
    max(CASE WHEN series = 'sales_annual' THEN growth END) AS sales_annual_growth,
    max(CASE WHEN series = 'sales_quarter' THEN value END) AS sales_quarter,
    max(CASE WHEN series = 'sales_quarter' THEN growth END) AS sales_quarter_growth,
    max(CASE WHEN series = 'roe' THEN value END) AS roe
  FROM lm GROUP BY code
),
newest_report AS (
  SELECT DISTINCT code FROM screen_history WHERE run_date = (SELECT max(run_date) FROM screen_history)
)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


LATEST_REVISION_SQL = _with(RESOLVED_CTE, """
SELECT 'annual' AS report_set, disclosure_no, disclosed_date, code, period_type, period_end,
       net_sales, operating_profit, profit, eps, total_assets, equity FROM a
UNION ALL
SELECT 'quarterly', disclosure_no, disclosed_date, code, period_type, period_end,
       net_sales, operating_profit, profit, eps, total_assets, equity FROM q""")

EPS_GROWTH_ANNUAL_SQL = _with(SERIES_CTE, "SELECT * FROM ea")
EPS_GROWTH_QUARTERLY_SQL = _with(SERIES_CTE, "SELECT * FROM eq")
SALES_GROWTH_ANNUAL_SQL = _with(SERIES_CTE, "SELECT * FROM sa")
DECUMULATED_SALES_SQL = _with(SERIES_CTE, "SELECT code, period_type, period_end, ytd, quarter_sales FROM dq")
SALES_GROWTH_QUARTERLY_SQL = _with(SERIES_CTE, "SELECT * FROM sq")
ROE_SQL = _with(SERIES_CTE, "SELECT * FROM ro")
LAST_THREE_PERIODS_SQL = _with(SERIES_CTE, "SELECT * FROM last3")
EPS_ANNUAL_ABOVE_SQL = _with(SERIES_CTE, """
SELECT code, min(growth) AS min_growth FROM last3 WHERE series = 'eps_annual'
GROUP BY code HAVING min(growth) > 0.25""")
SCREEN_EPS_ANNUAL_SQL = _with(SERIES_CTE, "SELECT * FROM s_ea")
GROWTH_ACCELERATING_SQL = _with(SERIES_CTE, "SELECT * FROM acc")
SCREEN_EPS_QUARTERLY_SQL = _with(SERIES_CTE, "SELECT * FROM s_eq")
SCREEN_SALES_SQL = _with(SERIES_CTE, "SELECT * FROM s_sa")
SCREEN_ROE_SQL = _with(SERIES_CTE, "SELECT * FROM s_ro_pass")
GROWTH_SCREEN_SQL = _with(SERIES_CTE, "SELECT * FROM screen")
TIER_LABEL_SQL = _with(SERIES_CTE, """
SELECT c.code, coalesce(s.tier, 'other') AS tier
FROM (SELECT DISTINCT code FROM statements) c LEFT JOIN screen s USING (code)""")
SCREEN_FLAGS_SQL = _with(SERIES_CTE, """
SELECT code, ea, eq, sa, r, ea AND eq AND sa AND r AS all_four FROM (
  SELECT c.code, c.code IN (SELECT code FROM s_ea) AS ea, c.code IN (SELECT code FROM s_eq) AS eq,
         c.code IN (SELECT code FROM s_sa) AS sa, c.code IN (SELECT code FROM s_ro_pass) AS r
  FROM (SELECT DISTINCT code FROM statements) c)""")
TRAILING_GROWTH_STATS_SQL = _with(SERIES_CTE, """
SELECT series, code, min(growth) AS growth_min, avg(growth) AS growth_mean, max(growth) AS growth_max
FROM last3 GROUP BY series, code""")
LATEST_METRICS_SQL = _with(SERIES_CTE, """
SELECT series, code, value, growth, period_end FROM (
  SELECT 'eps_annual' AS series, code, eps AS value, eps_growth AS growth, period_end FROM ea
  UNION ALL SELECT 'eps_quarter', code, eps, eps_growth, period_end FROM eq
  UNION ALL SELECT 'sales_annual', code, sales, sales_growth, period_end FROM sa
  UNION ALL SELECT 'sales_quarter', code, quarter_sales, sales_growth, period_end FROM sq
  UNION ALL SELECT 'roe', code, roe, NULL, period_end FROM ro)
QUALIFY row_number() OVER (PARTITION BY series, code ORDER BY period_end DESC) = 1""")

COERCE_NUMERIC_SQL = f"""
SELECT disclosure_no, code, {_num('net_sales')} AS net_sales, {_num('operating_profit')} AS operating_profit,
       {_num('profit')} AS profit, {_num('eps')} AS eps, {_num('total_assets')} AS total_assets,
       {_num('equity')} AS equity
FROM statements"""

FILTER_ANNUAL_SQL = """
SELECT disclosure_no, code, doc_type, period_type, period_end FROM statements
WHERE doc_type = 'FYFinancialStatements_Consolidated_JP'"""

FILTER_QUARTERLY_SQL = """
SELECT disclosure_no, code, doc_type, period_type, period_end FROM statements
WHERE contains(doc_type, 'FinancialStatements_Consolidated_JP')"""


def _ratios(src: str) -> str:
    n = {c: _num(c) for c in ("net_sales", "operating_profit", "profit", "total_assets", "equity")}
    return f"""
  100 * {n['profit']} / NULLIF({n['equity']}, 0) AS roe_pct,
  100 * {n['profit']} / NULLIF({n['total_assets']}, 0) AS roa_pct,
  100 * {n['operating_profit']} / NULLIF({n['net_sales']}, 0) AS operating_margin_pct,
  100 * {n['profit']} / NULLIF({n['net_sales']}, 0) AS net_margin_pct,
  100 * {n['equity']} / NULLIF({n['total_assets']}, 0) AS equity_ratio_pct,
  {n['net_sales']} / NULLIF({n['total_assets']}, 0) AS asset_turnover
FROM {src}"""


FINANCIAL_RATIOS_SQL = ("SELECT disclosure_no, code, period_end," +
                        _ratios("(SELECT DISTINCT * FROM statements WHERE disclosure_no IS NOT NULL)"))

LATEST_FINANCIAL_RATIOS_SQL = _with(RESOLVED_CTE, """,
la AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY code ORDER BY period_end DESC) = 1)
SELECT la.code, l.sector17_name, la.period_end,""" + _ratios("la JOIN listed l USING (code)").replace(
    "FROM la JOIN", "FROM la JOIN"))

CONSOLIDATED_REPORT_SQL = _with(SERIES_CTE, """,
st AS (SELECT series, code, min(growth) AS mn, avg(growth) AS av, max(growth) AS mx FROM last3 GROUP BY series, code)
SELECT s.code, l.company_name, l.sector17_name AS sector, l.market_code, s.tier,
  (SELECT value FROM lm WHERE lm.code = s.code AND series = 'eps_annual') AS eps_annual,
  (SELECT growth FROM lm WHERE lm.code = s.code AND series = 'eps_annual') AS eps_annual_growth,
  (SELECT period_end FROM lm WHERE lm.code = s.code AND series = 'eps_annual') AS eps_annual_date,
  (SELECT mn FROM st WHERE st.code = s.code AND series = 'eps_annual') AS eps_annual_growth_min,
  (SELECT av FROM st WHERE st.code = s.code AND series = 'eps_annual') AS eps_annual_growth_mean,
  (SELECT mx FROM st WHERE st.code = s.code AND series = 'eps_annual') AS eps_annual_growth_max,
  (SELECT value FROM lm WHERE lm.code = s.code AND series = 'eps_quarter') AS eps_quarter,
  (SELECT growth FROM lm WHERE lm.code = s.code AND series = 'eps_quarter') AS eps_quarter_growth,
  (SELECT period_end FROM lm WHERE lm.code = s.code AND series = 'eps_quarter') AS eps_quarter_date,
  (SELECT mn FROM st WHERE st.code = s.code AND series = 'eps_quarter') AS eps_quarter_growth_min,
  (SELECT av FROM st WHERE st.code = s.code AND series = 'eps_quarter') AS eps_quarter_growth_mean,
  (SELECT mx FROM st WHERE st.code = s.code AND series = 'eps_quarter') AS eps_quarter_growth_max,
  (SELECT value FROM lm WHERE lm.code = s.code AND series = 'sales_annual') AS sales_annual,
  (SELECT growth FROM lm WHERE lm.code = s.code AND series = 'sales_annual') AS sales_annual_growth,
  (SELECT period_end FROM lm WHERE lm.code = s.code AND series = 'sales_annual') AS sales_annual_date,
  (SELECT value FROM lm WHERE lm.code = s.code AND series = 'sales_quarter') AS sales_quarter,
  (SELECT growth FROM lm WHERE lm.code = s.code AND series = 'sales_quarter') AS sales_quarter_growth,
  (SELECT period_end FROM lm WHERE lm.code = s.code AND series = 'sales_quarter') AS sales_quarter_date,
  (SELECT mn FROM st WHERE st.code = s.code AND series = 'sales_quarter') AS sales_quarter_growth_min,
  (SELECT av FROM st WHERE st.code = s.code AND series = 'sales_quarter') AS sales_quarter_growth_mean,
  (SELECT mx FROM st WHERE st.code = s.code AND series = 'sales_quarter') AS sales_quarter_growth_max,
  (SELECT value FROM lm WHERE lm.code = s.code AND series = 'roe') AS roe,
  (SELECT period_end FROM lm WHERE lm.code = s.code AND series = 'roe') AS roe_date
FROM screen s JOIN listed l USING (code)""")

WATCHLIST_METRICS_SQL = _with(SERIES_CTE, """
SELECT l.code, l.company_name, l.sector17_name AS sector, l.market_code,
       w.eps_annual, w.eps_annual_growth, w.eps_annual_date, w.eps_quarter, w.eps_quarter_growth,
       w.eps_quarter_date, w.sales_annual, w.sales_annual_growth, w.sales_quarter, w.sales_quarter_growth, w.roe
FROM listed l JOIN newest_report n USING (code) LEFT JOIN wide w USING (code)""")

LISTED_METRICS_SQL = _with(SERIES_CTE, """
SELECT l.code, l.company_name, l.sector17_name, l.market_code,
       w.eps_annual, w.eps_quarter, w.sales_annual, w.sales_quarter, w.roe
FROM listed l LEFT JOIN wide w USING (code)""")

TOP_TARGETS_SQL = _with(SERIES_CTE, """
SELECT l.* FROM listed l
WHERE l.code IN (SELECT code FROM screen WHERE tier = 'all' ORDER BY code LIMIT 50)""")

SECTOR_COUNTS_SQL = _with(SERIES_CTE, """
SELECT l.sector17_name AS sector, s.tier, count(DISTINCT s.code) AS companies
FROM screen s JOIN listed l USING (code) GROUP BY l.sector17_name, s.tier""")

NEW_VERSUS_STORED_SQL = _with(SERIES_CTE, """
SELECT 'added' AS change, code FROM screen WHERE code NOT IN (SELECT code FROM newest_report)
UNION ALL SELECT 'removed', code FROM newest_report WHERE code NOT IN (SELECT code FROM screen)""")

NEWEST_REPORT_FILINGS_SQL = """
SELECT disclosure_no, disclosed_date, code, doc_type, period_end, eps FROM statements
WHERE code IN (SELECT code FROM screen_history WHERE run_date = (SELECT max(run_date) FROM screen_history))"""

FILINGS_AS_KNOWN_SQL = """
WITH f AS (SELECT DISTINCT * FROM statements WHERE contains(doc_type, 'FinancialStatements_Consolidated_JP')),
s AS (SELECT 'quarterly' AS report_set, * FROM f
      UNION ALL SELECT 'annual', * FROM f WHERE doc_type = 'FYFinancialStatements_Consolidated_JP'),
spans AS (SELECT s.*, disclosed_date AS valid_from, (
            SELECT min(n.disclosed_date) FROM s n WHERE n.report_set = s.report_set AND n.code = s.code
            AND n.period_end = s.period_end AND n.disclosure_no > s.disclosure_no) AS valid_to FROM s)
SELECT report_set, disclosure_no, code, period_type, period_end, valid_from, valid_to,
       net_sales, operating_profit, profit, eps, total_assets, equity
FROM spans WHERE valid_to IS NULL OR valid_to > valid_from"""

EARNINGS_CALENDAR_SQL = """
WITH f AS (SELECT code, period_end, arg_min(period_type, disclosure_no) AS type,
                  arg_min(disclosed_date, disclosure_no) - period_end AS delay
           FROM statements WHERE contains(doc_type, 'FinancialStatements_Consolidated_JP')
           AND period_type IN ('1Q', '2Q', '3Q', 'FY') GROUP BY code, period_end),
n AS (SELECT code, max(period_end) AS last_period_end,
             CASE arg_max(type, period_end) WHEN '1Q' THEN '2Q' WHEN '2Q' THEN '3Q' WHEN '3Q' THEN 'FY' ELSE '1Q' END AS next_type
      FROM f WHERE code IN (SELECT code FROM listed) GROUP BY code),
d AS (SELECT code, last_period_end, next_type, last_day(last_period_end + INTERVAL 3 MONTH) AS next_end,
             CAST(coalesce(quantile_disc(delay, 0.5) FILTER (WHERE type = next_type), quantile_disc(delay, 0.5)) AS INT) AS delay
      FROM n JOIN f USING (code) GROUP BY ALL)
SELECT code, last_period_end, next_type, next_end, delay, next_end + delay AS expected,
       next_end + delay < (SELECT max(disclosed_date) FROM statements) AS overdue
FROM d"""
