-- The whole daily tax mart, as the stream leaves it.
-- uses: tax_daily
SELECT * FROM tax_daily
