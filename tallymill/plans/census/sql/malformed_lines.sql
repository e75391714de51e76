-- The lines that cannot be loaded.
-- uses: filled_lines
SELECT file_name, line_no, len(f)::INT AS field_count,
       if(len(f) = 15, 'not_integer', 'field_count') AS reason,
       if(len(f) = 15, unreadable, []) AS bad_fields, line
FROM filled_lines
WHERE len(f) <> 15 OR len(unreadable) > 0
