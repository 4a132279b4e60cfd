SELECT hub_city, destination_pincode, shipments, CAST(rank AS INTEGER) AS rank
FROM (SELECT h.hub_city, f.destination_pincode, count(DISTINCT f.shipment_id) AS shipments,
             row_number() OVER (PARTITION BY h.hub_city
                                ORDER BY count(DISTINCT f.shipment_id) DESC, f.destination_pincode) AS rank
      FROM fact f JOIN dim_hub h ON f.hub_id = h.hub_id
      WHERE f.status = 'DELIVERED' AND f.destination_pincode IS NOT NULL
      GROUP BY h.hub_city, f.destination_pincode)
WHERE rank <= 20
