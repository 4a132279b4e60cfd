SELECT t.partner_name, s.status, coalesce(r.shipments, 0) AS shipments,
       CAST(CAST((20000 * coalesce(r.shipments, 0) + t.total) // (2 * t.total) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(5,2)) AS share_pct
FROM (SELECT p.partner_name, count(DISTINCT f.shipment_id) AS total
      FROM fact f JOIN dim_partner p ON f.partner_id = p.partner_id GROUP BY p.partner_name) t
CROSS JOIN (SELECT unnest(['PICKED_UP', 'IN_TRANSIT', 'AT_HUB', 'OUT_FOR_DELIVERY', 'DELIVERED', 'DELAYED']) AS status) s
LEFT JOIN (SELECT p.partner_name, f.status, count(DISTINCT f.shipment_id) AS shipments
           FROM fact f JOIN dim_partner p ON f.partner_id = p.partner_id GROUP BY ALL) r
  ON r.partner_name = t.partner_name AND r.status = s.status
