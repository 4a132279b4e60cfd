SELECT landing_date, file_name, count(*) AS total_lines,
       CAST(count(*) FILTER (WHERE blank) AS BIGINT) AS blank_lines,
       CAST(count(*) FILTER (WHERE NOT blank AND NOT ignored AND NOT obj) AS BIGINT) AS malformed_lines,
       CAST(count(*) FILTER (WHERE NOT blank AND NOT ignored AND obj) AS BIGINT) AS event_lines,
       bool_and(ignored) AS ignored,
       count(DISTINCT line) FILTER (WHERE NOT blank) AS distinct_lines
FROM (SELECT *, regexp_matches(line, '^\s*$') AS blank, NOT suffix(file_name, '.json') AS ignored,
             CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS obj
      FROM landing_lines)
GROUP BY landing_date, file_name
