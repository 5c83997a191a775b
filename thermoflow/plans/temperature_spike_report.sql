-- Polls more than 10 °C away from the median of the three usable polls before and the three after them.
WITH polls AS (
    SELECT DISTINCT seq, device, sensor_id, polled_at, status, body FROM device_polls
), parsed AS (
    SELECT *,
        CASE WHEN coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false)
              AND json_type(try_cast(body AS JSON), '$.state.temperature') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(try_cast(body AS JSON), '$.state.temperature')::VARCHAR AS INTEGER) END AS raw
    FROM polls
), near AS (
    SELECT seq, device, sensor_id, polled_at, raw,
        median(raw::DOUBLE) OVER (PARTITION BY device, sensor_id ORDER BY polled_at, seq
                                  ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW) AS expected
    FROM parsed WHERE status = 200 AND raw <> 0
)
SELECT * FROM near WHERE abs(raw - expected) > 1000
