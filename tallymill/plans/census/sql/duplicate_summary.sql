-- Repeated rows, counted both ways.
SELECT coalesce(sum(copies), 0)::BIGINT AS total_rows, count(*) AS distinct_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (copies > 1) AS duplicate_groups,
       coalesce(sum(copies) FILTER (copies > 1), 0)::BIGINT AS rows_in_groups
FROM (SELECT * EXCLUDE (row_no), count(*) AS copies FROM census_records GROUP BY ALL)
