-- Complimentary sales and value per cashier and month.
-- uses: compliment_fact
SELECT raw_mart_compliment_cashier_id AS cashier_id, CAST(year(raw_mart_compliment_date) AS INTEGER) AS year, CAST(month(raw_mart_compliment_date) AS INTEGER) AS month,
  COUNT(*) AS compliments, CAST(SUM(raw_mart_compliment_value) AS DECIMAL(38,8)) AS value
FROM compliment_fact GROUP BY 1, 2, 3
