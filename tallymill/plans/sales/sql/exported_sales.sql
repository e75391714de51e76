-- The valid sales as they come back from CSV, which cannot tell an empty text from none.
-- uses: valid_sales
SELECT month, region, amount, nullif(category, '') AS category FROM valid_sales
