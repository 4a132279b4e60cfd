SELECT landing_date,
       CASE WHEN lag < 0 THEN '<0' WHEN lag = 0 THEN '0' WHEN lag = 1 THEN '1' WHEN lag <= 7 THEN '2-7'
            WHEN lag <= 30 THEN '8-30' ELSE '>30' END AS lag_bucket,
       count(*) AS processed_rows, min(event_date) AS oldest_event_date
FROM (SELECT *, datediff('day', event_date, landing_date) AS lag FROM keyed)
GROUP BY ALL
