-- What feature preparation learns from the labelled rows.
-- uses: census_fields, number_cells, category_cells
WITH medians AS (
    SELECT feature, median(value::DOUBLE) AS fill_number
    FROM number_cells WHERE is_training GROUP BY feature
), numbers AS (
    SELECT feature, count(*) - count(value) AS nulls, fill_number,
           (sum(value) + (count(*) - count(value)) * fill_number) / count(*) AS mean,
           stddev_pop(coalesce(value, fill_number)) AS deviation
    FROM number_cells JOIN medians USING (feature) WHERE is_training GROUP BY feature, fill_number
), categories AS (
    SELECT feature, sum(n) FILTER (value IS NULL) AS nulls,
           first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS fill_text,
           list(value ORDER BY value) FILTER (value IS NOT NULL) AS levels
    FROM (SELECT feature, value, count(*) AS n FROM category_cells WHERE is_training GROUP BY ALL)
    GROUP BY feature
)
SELECT column_name AS feature, if(f.kind = 'text', 'categorical', 'numeric') AS kind,
       coalesce(n.nulls, c.nulls, 0)::BIGINT AS missing_count, fill_number, mean,
       if(deviation = 0, 1, deviation) AS scale, fill_text, levels
FROM census_fields f
LEFT JOIN numbers n ON n.feature = column_name
LEFT JOIN categories c ON c.feature = column_name
WHERE column_name <> 'income'
