-- The advisors after a merge.
-- uses: filled_inserts
SELECT *, false AS is_new FROM advisors
UNION ALL
SELECT s.id, p.id, i.assigned_at, true
FROM filled_inserts i
JOIN (FROM students QUALIFY count(*) OVER (PARTITION BY student_no) = 1) s USING (student_no)
JOIN (FROM professors QUALIFY count(*) OVER (PARTITION BY professor_no) = 1) p USING (professor_no)
ANTI JOIN advisors a ON a.student_id = s.id
WHERE target = 'advisors' AND i.assigned_at IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY s.id)
