-- uses: processed_judgements
SELECT row_number() OVER (ORDER BY id, brand_no)::INTEGER AS row_no, * FROM processed_judgements QUALIFY row_no <= 100
