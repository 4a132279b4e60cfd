SELECT hub_id, date_key, delivered_today,
       CAST(sum(delivered_today) OVER (PARTITION BY hub_id ORDER BY date_key) AS BIGINT) AS running_delivered
FROM (SELECT hub_id, date_key, CAST(count(*) FILTER (WHERE status = 'DELIVERED') AS BIGINT) AS delivered_today
      FROM fact GROUP BY hub_id, date_key)
ORDER BY hub_id, date_key
