SELECT shift, CAST(hour(check_ts) AS INTEGER) AS hour, count(*) AS checks
FROM ppe_checks p
WHERE check_ts IS NOT NULL
  AND EXISTS (SELECT 1 FROM shift_schedule s WHERE s.shift = p.shift)
  AND NOT EXISTS (
      SELECT 1 FROM shift_schedule s, range(24) h(hour)
      WHERE s.shift = p.shift AND h.hour = hour(p.check_ts)
        AND (h.hour - s.start_hour + 24) % 24 < CASE WHEN s.end_hour = s.start_hour THEN 24
                                                   ELSE (s.end_hour - s.start_hour + 24) % 24 END)
GROUP BY ALL
