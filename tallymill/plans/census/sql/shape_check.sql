-- Each file's rows and columns against its manifest.
-- uses: manifest_claims, filled_lines
SELECT file_name,
       CASE WHEN content IS NULL OR stated_rows IS NULL OR stated_columns IS NULL THEN 'unchecked'
            WHEN stated_rows <> coalesce(filled, 0) THEN 'row_mismatch'
            WHEN stated_columns <> 15 THEN 'column_mismatch'
            ELSE 'ok' END AS status,
       if(content IS NULL, NULL, coalesce(filled, 0)) AS actual_rows,
       if(content IS NULL, NULL, coalesce(ragged, 0)) AS ragged_rows
FROM manifest_claims
LEFT JOIN (
    SELECT file_name, count(*) AS filled, count(*) FILTER (len(f) <> 15) AS ragged
    FROM filled_lines GROUP BY file_name
) USING (file_name)
