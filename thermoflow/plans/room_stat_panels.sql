-- Latest per-minute mean and colour of each sensor 27 and 34 series over the last 30 minutes.
WITH means AS (
    SELECT tags['type'] AS panel, series, field,
        make_timestamp(least((time_ns // 60000000000 + 1) * 60000000000, epoch_ns(TIMESTAMPTZ '2026-03-15 00:00:00+00')) // 1000) AS time,
        avg(value) AS value
    FROM point_store
    WHERE measurement = 'temp_sensor_reading' AND tags['type'] IN ('27', '34') AND tags['host'] = tags['type']
      AND time_ns >= epoch_ns(TIMESTAMPTZ '2026-03-14 23:30:00+00') AND time_ns < epoch_ns(TIMESTAMPTZ '2026-03-15 00:00:00+00')
    GROUP BY ALL
)
SELECT panel, series, field, max(time) AS time, arg_max(value, time) AS value,
    CASE WHEN isnan(arg_max(value, time)) THEN NULL WHEN arg_max(value, time) >= 80 THEN 'red' ELSE 'green' END AS color
FROM means
WHERE value IS NOT NULL
GROUP BY ALL
