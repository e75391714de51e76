-- The sales of at least 1000 per region.
-- uses: countable_sales
SELECT region, row_number() OVER (ORDER BY region) AS position, count(*) AS sale_count,
       sum(amount) AS total_amount
FROM countable_sales
WHERE amount >= 1000
GROUP BY region
