-- All summaries in one table.
-- uses: checked_records, region_totals, region_ranking, month_category_totals, top_amounts
SELECT 'region_total' AS section, region AS name, '' AS month, total_amount AS value
FROM region_totals
UNION ALL SELECT 'region_count', region, '', sale_count FROM region_ranking
UNION ALL SELECT 'category_count', category, '', count(*) FROM countable_sales GROUP BY category
UNION ALL SELECT 'month_category_total', category, month, total_amount FROM month_category_totals
UNION ALL SELECT 'top_amount', record_no::VARCHAR, '', amount FROM top_amounts
UNION ALL SELECT 'records', 'accepted', '', count(*) FROM countable_sales
UNION ALL SELECT 'records', 'rejected', '', count(error) FROM checked_records
UNION ALL SELECT 'records', 'above_1000', '', count(*) FROM countable_sales WHERE amount > 1000
