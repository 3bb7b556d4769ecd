-- uses: merged_judgements, holdout_split
SELECT side, count(*) AS row_count, any_value(mean) AS prediction, avg((relevance - mean) ** 2) AS mse, sqrt(mse) AS rmse
FROM (
    SELECT side, relevance, avg(relevance) FILTER (side = 'train') OVER () AS mean
    FROM merged_judgements JOIN holdout_split USING (id)
)
GROUP BY side
