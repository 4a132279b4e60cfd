SELECT q.landing_date, q.quarantine_reason, q.quarantined,
       CAST(CAST((20000 * q.quarantined + d.n) // (2 * d.n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) AS share_pct
FROM (SELECT landing_date, quarantine_reason, count(*) AS quarantined FROM tagged
      WHERE quarantine_reason <> '' GROUP BY ALL) q
JOIN (SELECT landing_date, count(*) AS n FROM tagged GROUP BY ALL) d USING (landing_date)
