-- The size and share of each income class.
-- uses: clean_records
SELECT income, count(*) AS row_count,
       round_even(10000 * count(*) / (SELECT count(*) FROM clean_records), 0) / 100
           AS share_percent,
       2 * count(*) < (SELECT count(*) FROM clean_records) AS is_minority
FROM clean_records
GROUP BY income
