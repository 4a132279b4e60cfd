SELECT f.shipment_id, f.event_time, f.status, p.partner_name, f.weight_kg,
       CAST(abs(f.weight_kg - m.m) / d.mad AS DOUBLE) AS score
FROM fact f
JOIN dim_partner p ON f.partner_id = p.partner_id
JOIN (SELECT partner_id, median(CAST(weight_kg AS DECIMAL(12,4))) AS m FROM fact WHERE weight_kg IS NOT NULL GROUP BY partner_id) m
  ON f.partner_id = m.partner_id
JOIN (SELECT f2.partner_id, median(CAST(abs(f2.weight_kg - m2.m) AS DECIMAL(12,4))) AS mad
      FROM fact f2 JOIN (SELECT partner_id, median(CAST(weight_kg AS DECIMAL(12,4))) AS m FROM fact WHERE weight_kg IS NOT NULL
                         GROUP BY partner_id) m2 ON f2.partner_id = m2.partner_id
      WHERE f2.weight_kg IS NOT NULL GROUP BY f2.partner_id) d
  ON f.partner_id = d.partner_id
WHERE f.weight_kg IS NOT NULL AND d.mad > 0 AND abs(f.weight_kg - m.m) / d.mad > 10
