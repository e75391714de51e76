-- The sales per month and category.
-- uses: countable_sales
SELECT month, category, dense_rank() OVER (ORDER BY month) AS month_position,
       count(*) AS sale_count, sum(amount) AS total_amount
FROM countable_sales
GROUP BY month, category
