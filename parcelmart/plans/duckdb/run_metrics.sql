SELECT d.landing_date, d.raw_rows, d.quarantined, d.valid - coalesce(p.processed, 0) AS duplicates,
       coalesce(p.processed, 0) AS processed, coalesce(p.inserted, 0) AS inserted,
       coalesce(p.processed, 0) - coalesce(p.inserted, 0) AS skipped
FROM (SELECT landing_date, count(*) AS raw_rows, count(*) FILTER (WHERE quarantine_reason <> '') AS quarantined,
             count(*) FILTER (WHERE quarantine_reason = '') AS valid
      FROM tagged GROUP BY landing_date) d
LEFT JOIN (
    SELECT landing_date, count(*) AS processed, count(*) FILTER (WHERE rn = 1) AS inserted
    FROM (SELECT landing_date, row_number() OVER (PARTITION BY sid, event_time, status
                                                  ORDER BY landing_date, source_file, line_no) AS rn FROM keyed)
    GROUP BY landing_date
) p USING (landing_date)
