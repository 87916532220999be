-- uses: spend_rows
SELECT spend_month, vendor_name, currency, document_type, count(*) AS row_count,
    count(DISTINCT document_id) AS document_count, sum(total_amount) AS total_spend,
    sum(total_amount) FILTER (place = 1) AS single_spend,
    total_spend - single_spend AS overstated_amount
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY spend_month, vendor_name, currency, document_type, document_id
        ORDER BY ingested_at, source_file_path) AS place
    FROM spend_rows
)
GROUP BY spend_month, vendor_name, currency, document_type HAVING max(place) > 1
