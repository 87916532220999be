-- uses: first_copies, line_totals
WITH judged AS (
    SELECT *, nullif(validation_status, 'VALID') AS failure,
        count(failure) OVER (PARTITION BY vendor_key, failure) AS failure_count
    FROM first_copies LEFT JOIN line_totals USING (row_id)
)
SELECT vendor_key, count(*) AS document_count, count(failure) AS rejected_count,
    rejected_count / document_count AS rejected_rate,
    first(failure ORDER BY failure_count DESC, failure) AS top_failure,
    CAST(coalesce(sum(lines), 0) AS BIGINT) AS line_count,
    CAST(coalesce(sum(failed_lines), 0) AS BIGINT) AS failed_line_count
FROM judged GROUP BY vendor_key
