-- Each field's kind, filled rows and first five values.
-- uses: census_fields
WITH cells AS (
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM census_records)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
)
SELECT column_name, position, kind, count(row_no) AS total_rows, count(cell) AS non_null_rows,
       coalesce((list(cell ORDER BY row_no) FILTER (row_no IS NOT NULL))[:5], []) AS first_values
FROM census_fields LEFT JOIN cells USING (column_name)
GROUP BY ALL
