-- The whole compliment table, as the stream leaves it.
-- uses: compliment_fact
SELECT * FROM compliment_fact
