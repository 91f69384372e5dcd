-- The whole sales fact, as the stream leaves it.
-- uses: sales_fact
SELECT * FROM sales_fact
