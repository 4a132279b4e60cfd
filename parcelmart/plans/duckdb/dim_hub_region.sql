SELECT h.hub_id, h.hub_code, h.hub_city, m.region, m.hub_code IS NOT NULL AS in_master
FROM dim_hub h
LEFT JOIN (SELECT trim(hub_code) AS code, region, hub_code FROM hub_master
           QUALIFY row_number() OVER (PARTITION BY trim(hub_code) ORDER BY hub_code <> trim(hub_code), hub_code) = 1) m
  ON h.hub_code = m.code
