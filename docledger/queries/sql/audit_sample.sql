-- uses: valid_originals
SELECT document_id, currency, source_file_path, total_amount,
    sum(total_amount) OVER (PARTITION BY currency ORDER BY document_id) AS running_total,
    CAST(floor(running_total)::HUGEINT // 100000
        - floor(running_total - total_amount)::HUGEINT // 100000
        AS BIGINT) AS hit_count
FROM valid_originals WHERE document_type IN ('invoice', 'receipt') QUALIFY hit_count > 0
