-- Each professor's advisees as a list.
-- uses: advisee_rosters
SELECT p.id AS professor_id, professor_no, name AS professor_name,
       count(student_id) AS advisee_count,
       coalesce(list(student_id ORDER BY student_id) FILTER (student_id IS NOT NULL), [])
           AS student_ids
FROM professors p LEFT JOIN advisee_rosters a ON a.professor_id = p.id
GROUP BY p.id, professor_no, name
