-- The three largest sales.
-- uses: countable_sales
SELECT (row_number() OVER (ORDER BY amount DESC, record_no))::INT AS position, *
FROM countable_sales
QUALIFY position <= 3
