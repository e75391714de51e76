-- Each category's amounts in input order.
-- uses: countable_sales
SELECT category, row_number() OVER (PARTITION BY category ORDER BY record_no) AS position,
       record_no, amount, count(*) OVER (PARTITION BY category) AS list_size
FROM countable_sales
