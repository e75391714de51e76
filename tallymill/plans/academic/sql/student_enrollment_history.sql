-- Each student's enrollments as a list.
-- uses: student_transcripts
SELECT s.id AS student_id, student_no, name AS student_name, count(position) AS enrollment_count,
       coalesce(
           list(
               struct_pack(
                   academic_year, semester, course_code, offering_id, enrolled_at,
                   status := t.status, score := t.score
               ) ORDER BY position
           ) FILTER (position IS NOT NULL),
           []
       ) AS history
FROM students s LEFT JOIN student_transcripts t ON t.student_id = s.id
GROUP BY s.id, student_no, name
