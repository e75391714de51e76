-- The students that a merge inserts, with consecutive ids.
-- uses: filled_inserts, sole_departments, student_outcomes
SELECT student_no, seq,
       (SELECT greatest(max(id), 0) FROM students) + row_number() OVER (ORDER BY seq) AS id,
       department_id, name, email, year_level, status, admission_date
FROM filled_inserts JOIN sole_departments USING (department_code)
WHERE seq IN (SELECT seq FROM student_outcomes WHERE outcome = 'inserted')
