-- Usable polls converted from hundredths of a degree Celsius to Fahrenheit.
WITH polls AS (
    SELECT DISTINCT seq, sensor_id, status, body FROM device_polls
), parsed AS (
    SELECT seq, sensor_id, status,
        CASE WHEN coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false)
              AND json_type(try_cast(body AS JSON), '$.state.temperature') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(try_cast(body AS JSON), '$.state.temperature')::VARCHAR AS INTEGER) END AS raw
    FROM polls
)
SELECT seq, sensor_id, raw, raw::DOUBLE / 100.0::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE AS temperature
FROM parsed
WHERE status = 200 AND raw IS NOT NULL AND raw <> 0
