-- Per-minute means of the sensor 27 and 34 temperature series over the last 30 minutes.
SELECT series, field,
    make_timestamp(least((time_ns // 60000000000 + 1) * 60000000000, epoch_ns(TIMESTAMPTZ '2026-03-15 00:00:00+00')) // 1000) AS time,
    avg(value) AS value,
    'mean' AS result
FROM point_store
WHERE measurement = 'temp_sensor_reading' AND tags['type'] IN ('27', '34') AND tags['host'] IN ('27', '34')
  AND time_ns >= epoch_ns(TIMESTAMPTZ '2026-03-14 23:30:00+00') AND time_ns < epoch_ns(TIMESTAMPTZ '2026-03-15 00:00:00+00')
GROUP BY ALL
