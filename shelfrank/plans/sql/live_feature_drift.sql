-- uses: feature_values, ridge_coefficients
SELECT
    feature,
    count(*) FILTER (NOT is_live) AS train_rows,
    count(*) FILTER (is_live) AS live_rows,
    avg(x) FILTER (NOT is_live) AS train_mean,
    avg(x) FILTER (is_live) AS live_mean,
    max(abs(train_share - live_share)) AS distance,
    count(*) FILTER (is_live AND x NOT BETWEEN least_trained AND most_trained) AS outside_rows,
    any_value(coefficient) * (live_mean - train_mean) AS score_shift
FROM (
    SELECT
        *,
        count_if(NOT is_live) OVER up_to / count_if(NOT is_live) OVER whole AS train_share,
        count_if(is_live) OVER up_to / count_if(is_live) OVER whole AS live_share,
        min(x) FILTER (NOT is_live) OVER whole AS least_trained,
        max(x) FILTER (NOT is_live) OVER whole AS most_trained
    FROM feature_values
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
)
JOIN ridge_coefficients USING (feature)
GROUP BY feature
HAVING live_rows > 0
