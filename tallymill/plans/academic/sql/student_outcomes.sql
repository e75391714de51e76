-- What a merge does with each sent student.
-- uses: filled_inserts, sole_departments
WITH screened AS (
    SELECT seq, student_no, email,
           CASE WHEN department_id IS NULL THEN 'bad_department'
                WHEN (length(student_no) <= 20 AND length(name) <= 100 AND length(email) <= 200
                      AND coalesce(length(phone), 0) <= 20 AND year_level BETWEEN 1 AND 4
                      AND status IN ('ENROLLED', 'LEAVE', 'GRADUATED')
                      AND admission_date IS NOT NULL) IS NOT TRUE THEN 'invalid' END AS fault
    FROM filled_inserts LEFT JOIN sole_departments USING (department_code)
    WHERE target = 'students'
), numbered AS (
    SELECT seq, student_no, email,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN student_no IN (SELECT student_no FROM students)
                     OR seq > min(seq) OVER (PARTITION BY student_no, fault)
                THEN 'skipped' END AS loss
    FROM screened
)
SELECT seq, student_no,
       CASE WHEN loss IS NOT NULL THEN loss
            WHEN email IN (SELECT email FROM students)
                 OR seq > min(seq) OVER (PARTITION BY email, loss) THEN 'email_clash'
            ELSE 'inserted' END AS outcome
FROM numbered
