-- The distribution of grades in every course.
-- uses: course_results
SELECT course_id, grade, course_code, count(*) AS result_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY course_id) AS share_percent,
       avg(score) AS mean_score
FROM course_results
GROUP BY course_id, grade, course_code
