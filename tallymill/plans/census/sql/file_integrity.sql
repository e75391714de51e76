-- Each file's size and hash against its manifest.
-- uses: manifest_claims
SELECT file_name,
       CASE WHEN content IS NULL THEN 'missing'
            WHEN kind IS DISTINCT FROM 'OBJECT' OR len(absent) > 0 THEN 'bad_manifest'
            WHEN stated_size IS DISTINCT FROM strlen(content) THEN 'size_mismatch'
            WHEN stated_sha256 IS DISTINCT FROM sha256(content) THEN 'hash_mismatch'
            ELSE 'ok' END AS status,
       strlen(content) AS actual_size, sha256(content) AS actual_sha256
FROM manifest_claims
