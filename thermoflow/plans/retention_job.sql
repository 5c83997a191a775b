-- The bucket after dropping points older than 7 days before 2026-03-15T00:00Z.
SELECT measurement, tags, series, field, value, time, time_ns, seq, day
FROM point_store
WHERE time_ns >= epoch_ns(TIMESTAMPTZ '2026-03-08 00:00:00+00')
