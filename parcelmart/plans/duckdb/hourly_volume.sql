SELECT CAST(hour(event_time) AS INTEGER) AS hour_of_day, count(*) AS event_count
FROM fact GROUP BY 1 ORDER BY 1
