-- Five checks before and after cleaning.
-- uses: both_stages
WITH listed AS (
    SELECT stage, income, list_value(UNPACK(COLUMNS(* EXCLUDE (stage))::VARCHAR)) AS cells
    FROM both_stages
), checks AS (
    SELECT stage, (count(cells) = 0)::BIGINT AS not_empty,
           coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS no_nulls,
           count(cells) - count(DISTINCT cells) AS no_duplicates,
           count(cells) - count(*) FILTER (income IN ('<=50K', '>50K')) AS known_labels,
           2 - count(DISTINCT income) FILTER (income IN ('<=50K', '>50K')) AS both_classes
    FROM (VALUES ('raw'), ('clean')) stages (stage) LEFT JOIN listed USING (stage)
    GROUP BY stage
)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (stage)) INTO NAME check_name VALUE violations)
