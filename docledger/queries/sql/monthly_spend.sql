-- uses: gold_vendor_spend
SELECT vendor_name, currency, spend_month, CAST(sum(document_count) AS BIGINT) AS document_count,
    sum(total_spend) AS total_spend
FROM gold_vendor_spend
WHERE vendor_name IS NOT NULL AND currency IS NOT NULL AND spend_month IS NOT NULL GROUP BY ALL
