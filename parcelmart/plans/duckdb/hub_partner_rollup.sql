SELECT h.hub_city, p.partner_name,
       CAST(CASE grouping(h.hub_city, p.partner_name) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       count(*) AS events, CAST(count(*) FILTER (WHERE f.is_delayed) AS BIGINT) AS delayed
FROM fact f JOIN dim_hub h ON f.hub_id = h.hub_id JOIN dim_partner p ON f.partner_id = p.partner_id
GROUP BY ROLLUP (h.hub_city, p.partner_name)
