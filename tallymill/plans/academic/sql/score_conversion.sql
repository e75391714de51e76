-- How each sent score fits the stored type.
SELECT seq, score AS raw_score, TRY_CAST(round(score, 2) AS DECIMAL(5, 2)) AS stored_score,
       CASE WHEN score IS NULL THEN 'no_score'
            WHEN abs(round(score, 2)) >= 1000 THEN 'overflow'
            WHEN round(score, 2) NOT BETWEEN 0 AND 100 THEN 'out_of_range'
            WHEN round(score, 2) <> score THEN 'rounded'
            ELSE 'exact' END AS outcome
FROM academic_inserts
WHERE target = 'enrollments'
