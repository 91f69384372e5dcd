-- Sales fact rows of merchant 1088421.
-- uses: sales_fact
SELECT * FROM sales_fact WHERE m_user_id_user = 1088421
