-- The enrollments after a merge.
-- uses: new_enrollments
SELECT *, false AS is_new FROM enrollments
UNION ALL
SELECT *, true FROM new_enrollments
