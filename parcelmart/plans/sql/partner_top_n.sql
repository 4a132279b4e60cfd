-- Three heaviest events for every partner; an unknown weight counts as heaviest.
SELECT dim_partner.partner_name, heaviest.shipment_id, heaviest.weight_kg
FROM dim_partner,
  LATERAL (
    SELECT shipment_id, weight_kg
    FROM fact_shipment_events
    WHERE fact_shipment_events.partner_id = dim_partner.partner_id
    ORDER BY weight_kg DESC NULLS FIRST, shipment_id, event_time, status
    LIMIT 3
  ) AS heaviest
ORDER BY partner_name, weight_kg DESC NULLS FIRST
