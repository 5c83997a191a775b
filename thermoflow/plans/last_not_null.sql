-- Latest non-null value of every series.
SELECT measurement, series, field, max(time_ns) AS time_ns, arg_max(value, time_ns) AS value
FROM point_store
WHERE value IS NOT NULL
GROUP BY ALL
