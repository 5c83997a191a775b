-- Polls marked bad (unusable) and skipped (after a bad poll in the same device cycle).
WITH polls AS (
    SELECT DISTINCT seq, device, cycle, sensor_id, polled_at, status, body FROM device_polls
), parsed AS (
    SELECT *,
        coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS is_object,
        CASE WHEN coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false)
              AND json_type(try_cast(body AS JSON), '$.state.temperature') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(try_cast(body AS JSON), '$.state.temperature')::VARCHAR AS INTEGER) END AS raw
    FROM polls
), marked AS (
    SELECT seq, device, cycle, sensor_id, polled_at,
        NOT (status = 200 AND is_object AND raw IS NOT NULL AND raw <> 0) AS bad
    FROM parsed
)
SELECT seq, device, cycle, sensor_id, bad,
    coalesce(bool_or(bad) OVER (PARTITION BY device, cycle ORDER BY polled_at, seq
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS skipped
FROM marked
