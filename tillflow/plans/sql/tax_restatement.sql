-- Monthly tax figures per outlet before and after the corrections, where they differ.
-- uses: tax_fact, tax_fact over corrected_headers
WITH old AS (
  SELECT m_user_id_user, m_cabang_id_cabang, year(raw_mart_tax_report_date) AS y, month(raw_mart_tax_report_date) AS m, count(*) AS n,
    coalesce(sum(raw_mart_tax_report_transaction_value), 0) AS v, coalesce(sum(raw_mart_tax_report_tax_value), 0) AS t,
    coalesce(sum(raw_mart_tax_report_tax_product), 0) AS p
  FROM tax_fact GROUP BY 1, 2, 3, 4
), new AS (
  SELECT m_user_id_user, m_cabang_id_cabang, year(raw_mart_tax_report_date) AS y, month(raw_mart_tax_report_date) AS m, count(*) AS n,
    coalesce(sum(raw_mart_tax_report_transaction_value), 0) AS v, coalesce(sum(raw_mart_tax_report_tax_value), 0) AS t,
    coalesce(sum(raw_mart_tax_report_tax_product), 0) AS p
  FROM tax_fact_over_corrected_headers GROUP BY 1, 2, 3, 4
), months AS (
  SELECT m_user_id_user, m_cabang_id_cabang, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
    coalesce(old.n, 0) AS old_receipts, coalesce(new.n, 0) AS new_receipts,
    CAST(coalesce(old.v, 0) AS DECIMAL(38,8)) AS old_transaction_value, CAST(coalesce(new.v, 0) AS DECIMAL(38,8)) AS new_transaction_value,
    CAST(coalesce(old.t, 0) AS DECIMAL(38,8)) AS old_tax_value, CAST(coalesce(new.t, 0) AS DECIMAL(38,8)) AS new_tax_value,
    CAST(coalesce(old.p, 0) AS DECIMAL(38,8)) AS old_tax_product, CAST(coalesce(new.p, 0) AS DECIMAL(38,8)) AS new_tax_product
  FROM old FULL JOIN new USING (m_user_id_user, m_cabang_id_cabang, y, m)
)
SELECT *, CAST(new_tax_value - old_tax_value AS DECIMAL(38,8)) AS tax_due FROM months
WHERE old_receipts <> new_receipts OR old_transaction_value <> new_transaction_value OR old_tax_value <> new_tax_value
  OR old_tax_product <> new_tax_product
