SELECT product_uid, product_description, update_id, changed_at
FROM (
    SELECT * FROM description_updates
    QUALIFY row_number() OVER (PARTITION BY product_uid ORDER BY changed_at DESC, update_id DESC) = 1
)
WHERE NOT is_deleted
UNION ALL
SELECT product_uid, product_description, NULL, NULL FROM product_descriptions ANTI JOIN description_updates USING (product_uid)
