-- Hourly means of each temperature series over 2026-03-01 to 2026-03-15, stamped at the window end.
SELECT series, field,
    make_timestamp(least((time_ns // 3600000000000 + 1) * 3600000000000, epoch_ns(TIMESTAMPTZ '2026-03-15 00:00:00+00')) // 1000) AS time,
    avg(value) AS value
FROM point_store
WHERE measurement = 'temp_sensor_reading'
  AND time_ns >= epoch_ns(TIMESTAMPTZ '2026-03-01 00:00:00+00') AND time_ns < epoch_ns(TIMESTAMPTZ '2026-03-15 00:00:00+00')
GROUP BY ALL
