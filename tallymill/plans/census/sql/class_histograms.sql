-- The bins of age and of education rank for each income class.
-- uses: clean_numbers
WITH axes AS (
    SELECT feature, if(feature = 'age', 30, 16) AS bins, min(value)::HUGEINT AS low,
           max(value)::HUGEINT - min(value) AS extent
    FROM clean_numbers
    WHERE feature IN ('age', 'education_num')
    GROUP BY feature
), placed AS (
    SELECT feature, income, count(*) AS n,
           if(extent = 0, bins // 2, least((value - low) * bins // nullif(extent, 0), bins - 1))
               AS bin
    FROM clean_numbers JOIN axes USING (feature)
    GROUP BY ALL
), grid AS (
    SELECT feature, income, class_rows, unnest(range(bins)) AS bin,
           low::DOUBLE - if(extent = 0, 0.5, 0) AS origin, greatest(extent, 1) / bins AS width
    FROM (SELECT feature, income, sum(n) AS class_rows FROM placed GROUP BY ALL)
    JOIN axes USING (feature)
)
SELECT feature, income, bin::INT AS bin, origin + bin * width AS lower_edge,
       origin + (bin + 1) * width AS upper_edge, coalesce(n, 0) AS row_count,
       row_count / class_rows AS probability, probability / width AS density
FROM grid LEFT JOIN placed USING (feature, income, bin)
