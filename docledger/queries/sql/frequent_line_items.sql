-- uses: valid_originals, judged_lines
SELECT item, count(*) AS line_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_lines
FROM valid_originals d JOIN judged_lines USING (row_id)
WHERE d.document_type IN ('invoice', 'receipt') AND item <> ''
GROUP BY item QUALIFY line_estimate * 1000 >= total_lines
