-- 10-minute means of every gauge series of sensors 27 and 34 on the last day, across measurements.
SELECT measurement, series, field,
    make_timestamp(least((time_ns // 600000000000 + 1) * 600000000000, epoch_ns(TIMESTAMPTZ '2026-03-15 00:00:00+00')) // 1000) AS time,
    avg(value) AS value,
    'mean' AS result
FROM point_store
WHERE tags['metric_type'] = 'gauge' AND tags['type'] IN ('27', '34') AND tags['host'] IN ('27', '34')
  AND time_ns >= epoch_ns(TIMESTAMPTZ '2026-03-14 00:00:00+00') AND time_ns < epoch_ns(TIMESTAMPTZ '2026-03-15 00:00:00+00')
GROUP BY ALL
