-- One numbered row per professor and advisee.
SELECT professor_id, student_id,
       row_number() OVER (PARTITION BY professor_id ORDER BY student_id) AS position,
       count(*) OVER (PARTITION BY professor_id) AS advisee_count
FROM (SELECT DISTINCT professor_id, student_id FROM advisors)
WHERE professor_id IN (SELECT id FROM professors) AND student_id IN (SELECT id FROM students)
