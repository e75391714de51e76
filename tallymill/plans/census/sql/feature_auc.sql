-- The ROC AUC of each numeric field, from the Mann-Whitney sum of mid-ranks.
-- uses: clean_numbers
WITH ranked AS (
    SELECT feature, income,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM clean_numbers
    WHERE feature <> 'income_label'
)
SELECT feature, count(*) FILTER (income = '>50K') AS positives,
       count(*) FILTER (income = '<=50K') AS negatives,
       (sum(mid_rank) FILTER (income = '>50K') - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY feature
