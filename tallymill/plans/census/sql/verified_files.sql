-- The files that agree with their manifests in size, hash and shape.
-- uses: file_integrity, shape_check
SELECT file_name FROM file_integrity WHERE status = 'ok'
INTERSECT
SELECT file_name FROM shape_check WHERE status = 'ok'
