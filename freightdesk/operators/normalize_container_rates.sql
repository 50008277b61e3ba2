-- Rate-card bucket: any '40' is 40HQ with HQ, HIGH or CUBE, else 40GP; else any '20' is 20GP.
SELECT line_id, CASE WHEN contains(upper(coalesce(container_type, '')), '40')
            THEN CASE WHEN regexp_matches(upper(coalesce(container_type, '')), 'HQ|HIGH|CUBE')
                      THEN '40HQ' ELSE '40GP' END
            WHEN contains(upper(coalesce(container_type, '')), '20') THEN '20GP'
            ELSE 'Unknown' END AS container_rate_type
FROM charge_ledger
