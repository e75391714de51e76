-- The regions by their number of sales.
-- uses: countable_sales
SELECT *, position <= 3 AS top_three
FROM (
    SELECT region, count(*) AS sale_count, min(record_no) AS first_record_no,
           row_number() OVER (ORDER BY count(*) DESC, min(record_no)) AS position
    FROM countable_sales
    GROUP BY region
)
