-- uses: page_elements, table_rows
-- Every value and cell that can be read as a number, and that number.
WITH spans AS (
    SELECT printed, regexp_extract(printed, '(?s)\d(.*\d)?') AS span,
        regexp_replace(span, '\D', '', 'g') AS digits,
        len(regexp_replace(regexp_extract(span, '[.,][^.,]*$'), '\D', '', 'g')) AS after_mark,
        len(digits) - CASE WHEN after_mark = 3 THEN 0 ELSE after_mark END AS whole
    FROM (SELECT raw_value AS printed FROM page_elements UNION SELECT unnest(cells) FROM table_rows)
)
SELECT printed,
    TRY_CAST(
        CASE WHEN regexp_matches(printed, '[-(]') THEN '-' ELSE '' END
        || left(digits, whole) || '.' || substr(digits, whole + 1) AS DECIMAL(18, 4)) AS number
FROM spans WHERE regexp_full_match(span, '[\d., '']+')
