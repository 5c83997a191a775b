-- Points of any measurement with type in (27, 34) and host in (27, 34), each tag on its own.
SELECT measurement, tags, series, field, value, time, time_ns, seq, day
FROM point_store
WHERE tags['type'] IN ('27', '34') AND tags['host'] IN ('27', '34')
