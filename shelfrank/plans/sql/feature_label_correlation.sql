-- uses: lexical_features
SELECT
    feature,
    count(x) AS row_count,
    count(*) - count(x) AS null_count,
    avg(x) AS mean_value,
    stddev_samp(x) AS std_value,
    if(count(DISTINCT x) > 1 AND count(DISTINCT relevance) FILTER (x IS NOT NULL) > 1, corr(x, relevance), NULL) AS correlation
FROM (SELECT COLUMNS(* EXCLUDE (id, brand_no))::DOUBLE FROM lexical_features)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (relevance))))
GROUP BY feature
