-- Pearson's r for every ordered pair of numeric columns of the clean table.
-- uses: clean_numbers
SELECT x.feature AS var_x, y.feature AS var_y,
       if(isfinite(corr(x.value, y.value)), corr(x.value, y.value), NULL) AS correlation
FROM clean_numbers x JOIN clean_numbers y USING (row_no)
GROUP BY ALL
