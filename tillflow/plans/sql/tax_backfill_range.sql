-- Daily tax mart rows of 2024-01-01 to 2024-03-31.
-- uses: tax_daily
SELECT * FROM tax_daily WHERE mart_tax_report_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
