-- The whole daily mart, as the stream leaves it.
-- uses: sales_daily
SELECT * FROM sales_daily
