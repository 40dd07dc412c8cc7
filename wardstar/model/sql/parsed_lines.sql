-- Each data line of the extracts, with its fields if it is well formed.
SELECT extract_id, well_formed,
       [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"')
             ELSE nullif(field, '') END
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
FROM (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){33}')
               AND NOT regexp_matches(line_text, '[\r\n]') AS well_formed
    FROM extract_lines
    WHERE line_no <> 1
)
