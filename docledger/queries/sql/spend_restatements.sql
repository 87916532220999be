-- uses: spend_rows
WITH arrivals AS (
    SELECT spend_month, currency,
        CAST(date_trunc('month', ingested_at AT TIME ZONE 'UTC') AS DATE) AS arrival_month,
        count(*) AS row_count, sum(total_amount) AS added_spend
    FROM spend_rows WHERE spend_month IS NOT NULL GROUP BY ALL
)
SELECT spend_month, currency, arrival_month,
    date_diff('month', spend_month, arrival_month) AS months_late, row_count, added_spend,
    sum(added_spend) OVER (published ORDER BY arrival_month) AS known_spend,
    known_spend / nullif(sum(added_spend) OVER published, 0) AS known_share
FROM arrivals WINDOW published AS (PARTITION BY spend_month, currency)
