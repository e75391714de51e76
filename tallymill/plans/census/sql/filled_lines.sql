-- The non-blank lines with their trimmed fields, and the numeric fields that hold no integer.
WITH lines AS (
    SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT file_name, string_split(content, chr(10)) AS parts FROM census_files)
), split AS (
    SELECT *,
           [
               nullif(nullif(
                   regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''
               ), '?')
               FOR cell IN string_split(line, ',')
           ] AS f
    FROM lines
)
SELECT *,
       [
           n.key FOR n IN map_entries(MAP {
               'age': f[1], 'fnlwgt': f[3], 'education_num': f[5], 'capital_gain': f[11],
               'capital_loss': f[12], 'hours_per_week': f[13]
           })
           IF n.value IS NOT NULL
               AND (NOT regexp_full_match(n.value, '[+-]?[0-9]+')
                    OR TRY_CAST(n.value AS BIGINT) IS NULL)
       ] AS unreadable
FROM split
WHERE list_count(f) > 0
