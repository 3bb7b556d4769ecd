-- One row for each lexical feature of each training or live pair, null counting as 0.
-- uses: overlap_features, holdout_split
SELECT is_live, id, brand_no, relevance, feature, coalesce(x, 0) AS x
FROM (
    SELECT is_live, id, brand_no, COLUMNS(* EXCLUDE (is_live, id, brand_no))::DOUBLE
    FROM overlap_features
    WHERE is_live OR id IN (SELECT id FROM holdout_split WHERE side = 'train')
)
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (is_live, id, brand_no, relevance))))
