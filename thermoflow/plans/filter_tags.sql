-- Temperature points tagged type=27 and host=27.
SELECT measurement, tags, series, field, value, time, time_ns, seq, day
FROM point_store
WHERE measurement = 'temp_sensor_reading' AND tags['type'] = '27' AND tags['host'] = '27'
