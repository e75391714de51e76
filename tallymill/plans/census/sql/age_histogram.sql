-- The age histogram of each income class, as densities.
-- uses: class_histograms
SELECT * EXCLUDE (feature, probability) FROM class_histograms WHERE feature = 'age'
