-- The daily sales mart of the corrected headers.
-- uses: sales_daily over corrected_headers
SELECT * FROM sales_daily_over_corrected_headers
