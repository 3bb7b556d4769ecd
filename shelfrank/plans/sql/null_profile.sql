-- uses: judgements_with_attributes
SELECT *
FROM (SELECT count(*) - count(COLUMNS(* EXCLUDE (attribute_no))) FROM judgements_with_attributes)
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
WHERE null_count > 0
