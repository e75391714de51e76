-- The nulls per field and in all cells.
-- uses: structure_profile
WITH counts AS (
    SELECT column_name, total_rows, total_rows - non_null_rows AS missing FROM structure_profile
)
SELECT column_name, (row_number() OVER (ORDER BY missing DESC, column_name))::INT AS position,
       missing AS missing_count,
       round_even(10000 * missing / total_rows, 0) / 100 AS missing_percent
FROM counts
WHERE missing > 0
UNION ALL
SELECT '*', 0, sum(missing)::BIGINT,
       round_even(10000 * sum(missing) / nullif(sum(total_rows), 0), 0) / 100
FROM counts
