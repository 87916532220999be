-- uses: judged_headers
SELECT CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) - days_in AS window_start,
    count(*) AS row_count,
    count(*) FILTER (validation_status <> 'VALID') AS rejected_count,
    count(*) FILTER (validation_status = 'TOTAL_MISMATCH') AS mismatch_count,
    rejected_count / row_count AS rejected_rate, row_count >= 20 AND rejected_rate > 0.25 AS alert
FROM judged_headers, (SELECT unnest([0, 1, 2, 3, 4, 5, 6]) AS days_in) GROUP BY window_start
