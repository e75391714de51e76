-- Each student's credits and credit-weighted mean score.
-- uses: course_results
SELECT s.id AS student_id, student_no, count(score) AS result_count,
       coalesce(sum(credits), 0)::BIGINT AS total_credits,
       sum(score * credits)::DOUBLE / sum(credits) AS weighted_mean_score
FROM students s LEFT JOIN course_results r ON r.student_id = s.id AND credits BETWEEN 1 AND 6
GROUP BY s.id, student_no
