-- Days until each battery's level reaches 0 on the least-squares line through its levels since the last rise.
WITH levels AS (
    SELECT series, time_ns, value, element_at(tags, 'host')[1] AS host,
        coalesce(value > lag(value) OVER (PARTITION BY series ORDER BY time_ns), false) AS risen
    FROM point_store
    WHERE measurement = 'sensor_battery' AND field = 'level' AND isfinite(value)
), counted AS (
    SELECT * FROM levels
    QUALIFY time_ns >= coalesce(max(time_ns) FILTER (risen) OVER (PARTITION BY series), time_ns)
), days AS (
    SELECT *, (time_ns - min(time_ns) OVER (PARTITION BY series))::DOUBLE / 86400e9 AS x FROM counted
), lines AS (
    SELECT series, arg_max({'host': host}, time_ns).host AS host, arg_max(value, time_ns) AS level, min(time_ns) AS since_ns,
        max(x) AS latest, min(value) = max(value) AS flat, regr_slope(value, x) AS slope, regr_intercept(value, x) AS start
    FROM days GROUP BY series
)
SELECT series, host, level, since_ns,
    CASE WHEN NOT flat THEN greatest(-start / slope - latest, 0) END AS days_left
FROM lines
