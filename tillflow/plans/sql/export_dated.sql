-- Dated export read back: daily tax mart rows of 2023-10-01.
-- uses: tax_daily
SELECT * FROM tax_daily WHERE mart_tax_report_date = DATE '2023-10-01'
