-- Published readings of a fail-fast ingest: those before the first failed response of their device.
WITH polls AS (
    SELECT DISTINCT seq, device, cycle, sensor_id, polled_at, status, body FROM device_polls
), parsed AS (
    SELECT *,
        CASE WHEN coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false)
              AND json_type(try_cast(body AS JSON), '$.state.temperature') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(try_cast(body AS JSON), '$.state.temperature')::VARCHAR AS INTEGER) END AS raw
    FROM polls
), failed AS (
    -- A response with the key is no failure, even if it holds null or zero.
    SELECT device, min((polled_at, seq)) AS first_failure FROM parsed
    WHERE status <> 200 OR NOT coalesce(
        json_type(try_cast(body AS JSON)) = 'OBJECT' AND json_type(try_cast(body AS JSON), '$.state') = 'OBJECT'
        AND json_exists(try_cast(body AS JSON), '$.state.temperature'), false)
    GROUP BY device
), marked AS (
    SELECT *, NOT (status = 200 AND raw IS NOT NULL AND raw <> 0) AS bad FROM parsed
), cut AS (
    SELECT *,
        coalesce(bool_or(bad) OVER (PARTITION BY device, cycle ORDER BY polled_at, seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS skipped
    FROM marked
), readings AS (
    SELECT seq, device, sensor_id, sensor_id::VARCHAR AS name,
        raw::DOUBLE / 100.0::DOUBLE * 1.8::DOUBLE + 32.0::DOUBLE AS temperature,
        date_trunc('millisecond', polled_at) AS datetimeMs, polled_at
    FROM cut WHERE NOT bad AND NOT skipped
)
SELECT f.* EXCLUDE (polled_at) FROM (
    SELECT seq, device, sensor_id, name, temperature, datetimeMs,
        temperature IS DISTINCT FROM coalesce(lag(temperature) OVER (PARTITION BY device, sensor_id ORDER BY polled_at, seq), 0.0)
            AS changed, polled_at
    FROM readings
) f LEFT JOIN failed USING (device)
WHERE first_failure IS NULL OR (f.polled_at, f.seq) < first_failure
