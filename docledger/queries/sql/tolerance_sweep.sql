-- uses: judged_headers
SELECT allowed_gap, document_type, currency,
    count(*) FILTER (total_variance <= allowed_gap) AS passed_count,
    count(*) - passed_count AS failed_count,
    coalesce(sum(total_amount) FILTER (total_variance <= allowed_gap), 0) AS passed_amount
FROM judged_headers, (SELECT unnest([0.00, 0.01, 0.02, 0.05, 0.10, 1.00]) AS allowed_gap)
WHERE validation_status IN ('VALID', 'TOTAL_MISMATCH')
GROUP BY allowed_gap, document_type, currency
