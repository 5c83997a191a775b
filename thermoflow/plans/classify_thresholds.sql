-- Temperature points coloured red from 80, green below, none for NaN.
SELECT series, field, time_ns, value,
    CASE WHEN isnan(value) THEN NULL WHEN value >= 80 THEN 'red' ELSE 'green' END AS color
FROM point_store
WHERE measurement = 'temp_sensor_reading'
