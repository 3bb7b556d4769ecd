-- uses: overlap_features
SELECT * EXCLUDE (is_live) FROM overlap_features WHERE NOT is_live
