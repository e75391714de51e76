-- The education ranks of each income class, as probabilities.
-- uses: class_histograms
SELECT * EXCLUDE (feature, density) FROM class_histograms WHERE feature = 'education_num'
