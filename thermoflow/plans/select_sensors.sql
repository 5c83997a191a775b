-- Polls of the panel sensors 27 and 34 with their 1-based place in that list.
SELECT seq, device, cycle, sensor_id, CASE sensor_id WHEN 27 THEN 1 WHEN 34 THEN 2 END AS list_position
FROM device_polls
WHERE sensor_id IN (27, 34)
