-- The numbered class list of every offering.
SELECT offering_id, student_id, student_no, name AS student_name,
       row_number() OVER (PARTITION BY offering_id ORDER BY student_id) AS position,
       count(*) OVER (PARTITION BY offering_id) AS roster_size
FROM (
    SELECT DISTINCT offering_id, student_id FROM enrollments
    WHERE status IN ('ENROLLED', 'COMPLETED')
)
JOIN students s ON s.id = student_id
WHERE offering_id IN (SELECT id FROM course_offerings)
