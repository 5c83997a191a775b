-- Bucket points with 2026-03-07T00:00Z <= time_ns < 2026-03-08T12:00Z and the bounds attached.
SELECT measurement, tags, series, field, value, time, time_ns, seq, day,
    TIMESTAMPTZ '2026-03-07 00:00:00+00' AS range_start, TIMESTAMPTZ '2026-03-08 12:00:00+00' AS range_stop
FROM point_store
WHERE time_ns >= epoch_ns(TIMESTAMPTZ '2026-03-07 00:00:00+00') AND time_ns < epoch_ns(TIMESTAMPTZ '2026-03-08 12:00:00+00')
