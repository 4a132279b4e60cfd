SELECT destination_pincode, est_count
FROM (SELECT destination_pincode, count(*) AS est_count, sum(count(*)) OVER () AS n
      FROM fact WHERE status = 'DELIVERED' AND destination_pincode IS NOT NULL GROUP BY destination_pincode)
WHERE est_count >= 0.005 * n
