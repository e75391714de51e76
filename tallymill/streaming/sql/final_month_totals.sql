-- The running totals once every record has arrived.
-- uses: month_category_totals
SELECT * EXCLUDE (month_position) FROM month_category_totals
