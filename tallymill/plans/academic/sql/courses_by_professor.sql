-- The courses that each professor teaches.
SELECT professor_id, course_id, professor_no, p.name AS professor_name, course_code,
       c.name AS course_name, count(*) AS offering_count, list(o.id ORDER BY o.id) AS offering_ids,
       count(DISTINCT academic_year || '/' || semester) AS term_count
FROM course_offerings o
JOIN professors p ON p.id = o.professor_id
JOIN courses c ON c.id = o.course_id
GROUP BY ALL
