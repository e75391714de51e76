-- The distinct values and the most frequent one of every text column.
-- uses: clean_records, census_fields
WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (
        UNPIVOT clean_records
        ON workclass, education, marital_status, occupation, relationship, race, sex,
           native_country, income
        INTO NAME column_name VALUE value
    )
    GROUP BY ALL
)
SELECT column_name, (row_number() OVER (ORDER BY count(n) DESC, column_name))::INT AS position,
       coalesce(sum(n), 0)::BIGINT AS value_count, count(n) AS distinct_count,
       first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
FROM census_fields LEFT JOIN counts USING (column_name)
WHERE kind = 'text'
GROUP BY column_name
