-- uses: judged_headers
SELECT vendor_key, number_key, count(*) AS document_count, min(seen_at) AS first_seen_at,
    list(seen_at ORDER BY seen_at)[2] AS duplicate_seen_at
FROM (
    SELECT vendor_key, number_key, document_id, min(ingested_at) AS seen_at FROM judged_headers
    WHERE validation_status = 'VALID' AND document_type = 'invoice'
        AND vendor_key <> '' AND number_key <> ''
    GROUP BY ALL
)
GROUP BY ALL HAVING count(*) > 1
