"""Oracle SQL (DuckDB dialect) for the screen-history jobs, used as test oracles."""

ROWS_CTE = """
r AS (SELECT DISTINCT ON (run_date, code) * FROM screen_history),
days AS (SELECT DISTINCT run_date FROM screen_history)"""

CHANGES_BODY = """
SELECT c.run_date, c.run_date - 1 AS previous_date, 'added' AS change, c.code, c.company_name, c.sector, c.tier
FROM r c WHERE c.run_date - 1 IN (SELECT run_date FROM days)
  AND NOT EXISTS (SELECT 1 FROM r p WHERE p.run_date = c.run_date - 1 AND p.code = c.code)
UNION ALL
SELECT p.run_date + 1, p.run_date, 'removed', p.code, p.company_name, p.sector, p.tier
FROM r p WHERE p.run_date + 1 IN (SELECT run_date FROM days)
  AND NOT EXISTS (SELECT 1 FROM r c WHERE c.run_date = p.run_date + 1 AND c.code = p.code)"""

SCREEN_CHANGES_SQL = f"WITH {ROWS_CTE}\n{CHANGES_BODY}"

SNAPSHOT_DATES_SQL = """
SELECT run_date, (run_date - 1) IN (SELECT DISTINCT run_date FROM screen_history) AS has_baseline,
       count(DISTINCT code) AS rows
FROM screen_history GROUP BY run_date"""

SCREEN_UNIVERSE_SQL = """
SELECT code, min(run_date) AS first_run, max(run_date) AS last_run, count(DISTINCT run_date) AS runs
FROM screen_history GROUP BY code"""

SCREEN_COUNTS_SQL = """
SELECT run_date, tier, count(DISTINCT code) AS companies FROM screen_history GROUP BY run_date, tier"""

TWO_NEWEST_REPORTS_SQL = """
WITH n AS (SELECT max(run_date) AS d FROM screen_history),
o AS (SELECT max(run_date) AS d FROM screen_history WHERE run_date < (SELECT d FROM n)),
nr AS (SELECT DISTINCT run_date, code, company_name, sector, tier FROM screen_history WHERE run_date = (SELECT d FROM n)),
orr AS (SELECT DISTINCT run_date, code, company_name, sector, tier FROM screen_history WHERE run_date = (SELECT d FROM o))
SELECT 'newer' AS side, * FROM nr WHERE code NOT IN (SELECT code FROM orr)
UNION ALL SELECT 'older', * FROM orr WHERE code NOT IN (SELECT code FROM nr)"""

SCREEN_TURNOVER_SQL = f"""WITH {ROWS_CTE},
ch AS ({CHANGES_BODY})
SELECT h.month, h.report_days, h.companies, coalesce(c.added, 0) AS added, coalesce(c.removed, 0) AS removed
FROM (SELECT date_trunc('month', run_date)::DATE AS month, count(DISTINCT run_date) AS report_days,
             count(DISTINCT code) AS companies FROM screen_history GROUP BY 1) h
LEFT JOIN (SELECT date_trunc('month', run_date)::DATE AS month,
                  CAST(sum(CASE WHEN change = 'added' THEN 1 ELSE 0 END) AS BIGINT) AS added,
                  CAST(sum(CASE WHEN change = 'removed' THEN 1 ELSE 0 END) AS BIGINT) AS removed
           FROM ch GROUP BY 1) c USING (month)"""

CHANGE_DIGEST_SQL = f"""WITH {ROWS_CTE},
ch AS ({CHANGES_BODY}),
entries AS (
  SELECT run_date, previous_date, change, code,
         '• ' || coalesce(code, 'N/A') || ' ' || coalesce(company_name, 'N/A') || chr(10)
         || '  [' || coalesce(sector, 'N/A') || '] ' || coalesce(tier, 'N/A') AS entry
  FROM ch
),
sections AS (
  SELECT run_date, previous_date, change, count(*) AS n,
         CASE change WHEN 'added' THEN '🆕 新規追加 (' ELSE '❌ 削除 (' END || count(*) || '銘柄):'
           || chr(10) || string_agg(entry, chr(10) ORDER BY code) || chr(10) AS section
  FROM entries GROUP BY run_date, previous_date, change
),
digest AS (
  SELECT run_date, previous_date,
         CAST(coalesce(max(CASE WHEN change = 'added' THEN n END), 0) AS BIGINT) AS added,
         CAST(coalesce(max(CASE WHEN change = 'removed' THEN n END), 0) AS BIGINT) AS removed,
         '📊 銘柄変動通知' || chr(10) || chr(10) || '📅 ' || CAST(previous_date AS VARCHAR) || ' → '
           || CAST(run_date AS VARCHAR) || chr(10)
           || coalesce(chr(10) || max(CASE WHEN change = 'added' THEN section END), '')
           || coalesce(chr(10) || max(CASE WHEN change = 'removed' THEN section END), '') AS full_text
  FROM sections GROUP BY run_date, previous_date
)
SELECT run_date, previous_date, added, removed,
       CASE WHEN length(full_text) > 2000
            THEN substring(full_text, 1, 1900) || chr(10) || chr(10) || '（メッセージが長いため省略されました）'
            ELSE full_text END AS message
FROM digest"""

SCREEN_TENURE_SQL = """
WITH d AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS n FROM (SELECT DISTINCT run_date FROM screen_history)),
p AS (SELECT DISTINCT code, run_date FROM screen_history),
i AS (SELECT p.code, p.run_date, d.n - row_number() OVER (PARTITION BY p.code ORDER BY p.run_date) AS stay
      FROM p JOIN d USING (run_date))
SELECT code, min(run_date) AS first_day, max(run_date) AS last_day, count(*) AS report_days
FROM i GROUP BY code, stay"""
