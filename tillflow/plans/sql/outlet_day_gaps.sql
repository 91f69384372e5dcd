-- Per outlet: first and last trading date, trading days, missing days between them and the longest gap.
-- uses: sales_daily
WITH days AS (
  SELECT DISTINCT m_user_id_user, m_cabang_id_cabang, mart_sales_dashboard_daily_date AS date FROM sales_daily
), gaps AS (
  SELECT *, COALESCE(date_diff('day', lag(date) OVER (PARTITION BY m_user_id_user, m_cabang_id_cabang ORDER BY date), date) - 1, 0) AS gap
  FROM days
)
SELECT m_user_id_user, m_cabang_id_cabang, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS trading_days,
  CAST(SUM(gap) AS BIGINT) AS missing_days, CAST(MAX(gap) AS INTEGER) AS longest_gap
FROM gaps GROUP BY 1, 2
