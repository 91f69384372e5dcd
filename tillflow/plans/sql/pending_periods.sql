-- Dates of 2023-01-01 to 2024-06-30 without a successful sales fact load, with the latest attempt's state.
WITH days AS (
  SELECT CAST(d AS DATE) AS run_date FROM range(DATE '2023-01-01', DATE '2024-07-01', INTERVAL 1 DAY) t(d)
), log AS (
  SELECT * FROM load_history WHERE task_id = 'sales_fact'
), latest AS (
  SELECT run_date, arg_max(state, (actdate, load_id)) AS last_state, bool_or(state = 'success') AS done
  FROM log GROUP BY run_date
)
SELECT days.run_date, latest.last_state FROM days LEFT JOIN latest ON latest.run_date = days.run_date
WHERE NOT COALESCE(latest.done, false)
