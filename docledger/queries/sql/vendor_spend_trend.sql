-- uses: monthly_spend
WITH pairs AS (
    SELECT now.*, past.total_spend AS spent,
        date_diff('month', past.spend_month, now.spend_month) AS ago
    FROM monthly_spend now JOIN monthly_spend past USING (vendor_name, currency)
)
SELECT vendor_name, currency, spend_month, total_spend,
    coalesce(sum(spent) FILTER (ago = 1), 0) AS previous_month_spend,
    coalesce(sum(spent) FILTER (ago = 12), 0) AS previous_year_spend,
    sum(spent) FILTER (ago BETWEEN 0 AND 2) AS trailing_3_month_spend,
    sum(spent) FILTER (ago BETWEEN 0 AND month(spend_month) - 1) AS year_to_date_spend,
    (total_spend - previous_month_spend) / nullif(previous_month_spend, 0) AS month_change
FROM pairs GROUP BY vendor_name, currency, spend_month, total_spend
