-- The status of each manifest, and the values of a sound one.
-- uses: manifest_claims
SELECT file_name,
       CASE WHEN manifest IS NULL THEN 'missing'
            WHEN kind IS NULL THEN 'bad_json'
            WHEN kind <> 'OBJECT' THEN 'not_object'
            WHEN len(absent) > 0 THEN 'missing_keys'
            ELSE 'ok' END AS status,
       if(status = 'missing_keys', absent, []) AS missing_keys,
       if(status = 'ok' AND stated_size % 1 = 0, TRY_CAST(stated_size AS BIGINT), NULL)
           AS size_bytes,
       if(status = 'ok', stated_sha256, NULL) AS sha256,
       if(status = 'ok' AND stated_rows % 1 = 0, TRY_CAST(stated_rows AS BIGINT), NULL)
           AS expected_rows,
       if(status = 'ok' AND stated_columns % 1 = 0, TRY_CAST(stated_columns AS BIGINT), NULL)
           AS expected_columns
FROM manifest_claims
