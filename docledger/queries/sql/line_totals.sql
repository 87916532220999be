-- uses: judged_lines
SELECT row_id, count(*) AS lines,
    count(*) FILTER (line_validation_status <> 'VALID') AS failed_lines,
    count(line_amount) AS amounts, sum(line_amount) AS line_total
FROM judged_lines GROUP BY row_id
