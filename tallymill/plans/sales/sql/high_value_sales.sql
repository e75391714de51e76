-- The sales strictly above 1000.
-- uses: countable_sales
SELECT * FROM countable_sales WHERE amount > 1000
