-- Report bucket: the leftmost size of 20, 40 or 45 decides, then the high-cube words.
SELECT line_id, CASE WHEN regexp_extract(upper(coalesce(container_type, '')), '(20|40|45)', 1) = '20' THEN '20GP'
            WHEN regexp_extract(upper(coalesce(container_type, '')), '(20|40|45)', 1) IN ('40', '45')
            THEN CASE WHEN regexp_matches(upper(coalesce(container_type, '')), 'HQ|HC|HIGH|CUBE')
                      THEN '40HQ' ELSE '40GP' END
            WHEN regexp_matches(upper(coalesce(container_type, '')), 'HQ|HC|HIGH|CUBE') THEN '40HQ'
            WHEN contains(upper(coalesce(container_type, '')), 'TEU') THEN '20GP'
            WHEN contains(upper(coalesce(container_type, '')), 'FEU') THEN '40GP'
            ELSE 'Unknown' END AS container_report_type
FROM charge_ledger
