-- Every enrollment's grade, with missing scores shown as 0.
-- uses: graded_enrollments
SELECT student_id, offering_id, status, score,
       coalesce(score, 0)::DECIMAL(5, 2) AS score_or_zero, grade
FROM graded_enrollments
