-- The enrollments that a merge inserts.
-- uses: filled_inserts, enrollment_keys
SELECT student_id, offering_id, enrolled_at, status, TRY_CAST(score AS DECIMAL(5, 2)) AS score
FROM filled_inserts i
JOIN enrollment_keys USING (seq)
ANTI JOIN (SELECT student_id, offering_id FROM enrollments) USING (student_id, offering_id)
WHERE outcome = 'resolved' AND enrolled_at IS NOT NULL
    AND status IN ('ENROLLED', 'CANCELLED', 'COMPLETED') AND coalesce(i.score, 0) BETWEEN 0 AND 100
QUALIFY seq = min(seq) OVER (PARTITION BY student_id, offering_id)
