-- Every bucket point as line-protocol text, fields sorted by name.
SELECT measurement, series, time_ns,
    regexp_replace(measurement, '([, ])', '\\\1', 'g')
    || CASE WHEN series <> '' THEN ',' || series ELSE '' END
    || ' ' || string_agg(regexp_replace(field, '([, =])', '\\\1', 'g') || '=' || regexp_replace(value::VARCHAR, '\.0$', ''), ',' ORDER BY field)
    || ' ' || time_ns::VARCHAR AS line
FROM point_store
GROUP BY measurement, series, time_ns
