-- Polls that hold a temperature but are not published: 0 °C, or skipped by the cycle rule.
WITH polls AS (
    SELECT DISTINCT seq, device, cycle, sensor_id, polled_at, status, body FROM device_polls
), parsed AS (
    SELECT *,
        CASE WHEN coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false)
              AND json_type(try_cast(body AS JSON), '$.state.temperature') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(try_cast(body AS JSON), '$.state.temperature')::VARCHAR AS INTEGER) END AS raw
    FROM polls
), cut AS (
    SELECT *,
        coalesce(bool_or(NOT (status = 200 AND raw IS NOT NULL AND raw <> 0))
                 OVER (PARTITION BY device, cycle ORDER BY polled_at, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS skipped
    FROM parsed
)
SELECT seq, device, sensor_id, sensor_id::VARCHAR AS name,
    raw::DOUBLE / 100.0::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE AS temperature,
    date_trunc('millisecond', polled_at) AS datetimeMs,
    CASE WHEN raw = 0 THEN 'zero' ELSE 'skipped' END AS cause
FROM cut WHERE status = 200 AND raw IS NOT NULL AND (raw = 0 OR skipped)
