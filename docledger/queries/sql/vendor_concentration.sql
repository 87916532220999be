-- uses: gold_vendor_spend
WITH vendors AS (
    SELECT currency, vendor_name, sum(total_spend) AS total_spend FROM gold_vendor_spend
    WHERE currency IS NOT NULL AND vendor_name IS NOT NULL GROUP BY ALL HAVING sum(total_spend) > 0
), ranked AS (
    SELECT *, row_number() OVER by_spend AS vendor_rank, sum(total_spend) OVER by_spend AS so_far,
        sum(total_spend) OVER (PARTITION BY currency) AS whole
    FROM vendors WINDOW by_spend AS (PARTITION BY currency ORDER BY total_spend DESC, vendor_name)
)
SELECT currency, vendor_name, total_spend, vendor_rank, so_far / whole AS cumulative_share,
    CASE WHEN (so_far - total_spend) * 100 < whole * 80 THEN 'A'
        WHEN (so_far - total_spend) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS spend_class
FROM ranked
