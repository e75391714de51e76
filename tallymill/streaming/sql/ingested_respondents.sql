-- The clean table once every census file has arrived.
-- uses: verified_usable_lines
SELECT DISTINCT * FROM verified_usable_lines
