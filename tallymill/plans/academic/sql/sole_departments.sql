-- The department codes that exactly one department has.
SELECT code AS department_code, min(id) AS department_id
FROM departments
GROUP BY code
HAVING count(*) = 1
