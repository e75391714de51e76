-- The files that contradict their manifests, and the unusable lines of the others.
-- uses: manifest_claims, file_integrity, shape_check, verified_files, filled_lines
SELECT file_name, 0::BIGINT AS line_no, 'refused_file' AS kind,
       CASE WHEN file_integrity.status <> 'ok' THEN file_integrity.status
            WHEN stated_rows IS DISTINCT FROM actual_rows THEN 'row_mismatch'
            ELSE 'column_mismatch' END AS reason,
       NULL AS line
FROM file_integrity
JOIN shape_check USING (file_name)
JOIN manifest_claims USING (file_name)
ANTI JOIN verified_files USING (file_name)
UNION ALL
SELECT file_name, line_no,
       if(len(f) <> 15 OR len(unreadable) > 0, 'malformed_line', 'rejected_row'),
       CASE WHEN len(f) <> 15 THEN 'field_count'
            WHEN len(unreadable) > 0 THEN 'not_integer'
            WHEN list_count(f) - list_count([f[2], f[7], f[14]]) < 12 THEN 'missing_value'
            WHEN f[15] NOT IN ('<=50K', '>50K') THEN 'unexpected_label' END AS reason,
       line
FROM filled_lines SEMI JOIN verified_files USING (file_name)
WHERE reason IS NOT NULL
