-- uses: monthly_spend
SELECT spend_month, currency,
    row_number() OVER (market ORDER BY total_spend DESC, vendor_name) AS vendor_rank,
    vendor_name, document_count, total_spend,
    total_spend / nullif(sum(total_spend) OVER market, 0) AS spend_share
FROM monthly_spend WINDOW market AS (PARTITION BY spend_month, currency) QUALIFY vendor_rank <= 10
