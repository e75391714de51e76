-- Whether each table's id is a sound primary key.
-- uses: table_row_counts, parent_ids
SELECT table_name, row_count, row_count - count(id) AS null_ids,
       count(id) - count(DISTINCT id) AS repeated_ids, min(id) AS lowest_id, max(id) AS highest_id,
       row_count = count(DISTINCT id) AS passed
FROM table_row_counts LEFT JOIN parent_ids ON parent_table = table_name
WHERE table_name NOT IN ('advisors', 'enrollments')
GROUP BY table_name, row_count
