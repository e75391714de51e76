-- Two readings of the same files, compared.
-- uses: census_fields
WITH lines AS (
    SELECT string_split(unnest(regexp_split_to_array(content, '\r?\n')), ',') AS raw
    FROM census_files
), cells AS (
    SELECT raw,
           [regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR cell IN raw]
               AS trimmed
    FROM lines
    WHERE len(raw) = 15
), a AS (
    SELECT [nullif(nullif(cell, ''), '?') FOR cell IN trimmed] AS f FROM cells
    WHERE list_count(f) > 0
), b AS (
    SELECT [if(raw[i] IN ('', ' ?'), NULL, trimmed[i]) FOR i IN range(1, 16)] AS f FROM cells
    WHERE raw[1] NOT IN ('', ' ?')
), missing AS (
    SELECT 'missing' AS metric, column_name,
           (SELECT count(*) FROM a WHERE f[position] IS NULL) AS value_a,
           (SELECT count(*) FROM b WHERE f[position] IS NULL) AS value_b
    FROM census_fields
), figures AS (
    FROM missing
    UNION ALL SELECT 'missing', '*', sum(value_a)::BIGINT, sum(value_b)::BIGINT FROM missing
    UNION ALL SELECT 'rows', '*', (SELECT count(*) FROM a), (SELECT count(*) FROM b)
    UNION ALL SELECT 'duplicates', '*', (SELECT count(*) - count(DISTINCT f) FROM a),
                     (SELECT count(*) - count(DISTINCT f) FROM b)
    UNION ALL SELECT 'unmatched', '*', (SELECT count(*) FROM (FROM a EXCEPT ALL FROM b)),
                     (SELECT count(*) FROM (FROM b EXCEPT ALL FROM a))
)
SELECT *, if(metric = 'unmatched', value_a + value_b = 0, value_a = value_b) AS agrees FROM figures
