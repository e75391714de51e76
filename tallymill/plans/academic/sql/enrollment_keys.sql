-- The student and offering that each sent enrollment names.
SELECT seq, if(s.n = 1, s.id, NULL) AS student_id, if(o.n = 1, o.id, NULL) AS offering_id,
       CASE WHEN s.n IS NULL THEN 'unknown_student' WHEN s.n > 1 THEN 'ambiguous_student'
            WHEN c.n IS NULL THEN 'unknown_course' WHEN c.n > 1 THEN 'ambiguous_course'
            WHEN o.n IS NULL THEN 'unknown_offering' WHEN o.n > 1 THEN 'ambiguous_offering'
            ELSE 'resolved' END AS outcome
FROM academic_inserts i
LEFT JOIN (SELECT student_no, min(id) AS id, count(*) AS n FROM students GROUP BY ALL) s
    USING (student_no)
LEFT JOIN (SELECT course_code, min(id) AS id, count(*) AS n FROM courses GROUP BY ALL) c
    USING (course_code)
LEFT JOIN (
    SELECT course_id, academic_year, semester, section_no, min(id) AS id, count(*) AS n
    FROM course_offerings GROUP BY ALL
) o ON o.course_id = if(c.n = 1, c.id, NULL) AND o.academic_year = i.academic_year
    AND o.semester = i.semester AND o.section_no = i.section_no
WHERE target = 'enrollments'
