SELECT p.partner_name, CAST(date_trunc('month', f.date_key) AS DATE) AS month, count(*) AS events,
       count(DISTINCT f.shipment_id) AS shipments,
       count(DISTINCT f.shipment_id) FILTER (WHERE f.status = 'DELIVERED') AS delivered,
       CAST(CAST((20000 * count(*) FILTER (WHERE f.is_delayed) + count(*)) // (2 * count(*)) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(5,2)) AS delay_pct,
       CASE WHEN count(f.weight_kg) > 0 THEN
         CAST(CAST((2 * CAST(sum(f.weight_kg * 100) AS BIGINT) + count(f.weight_kg)) // (2 * count(f.weight_kg))
                   AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_weight_kg
FROM fact f JOIN dim_partner p ON f.partner_id = p.partner_id
GROUP BY ALL
