-- Distinct polls with the raw temperature and the reason a response is unusable.
WITH polls AS (
    SELECT DISTINCT seq, device, cycle, sensor_id, polled_at, status, body FROM device_polls
), parsed AS (
    SELECT *,
        coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS is_object
    FROM polls
), keyed AS (
    SELECT *,
        is_object AND coalesce(json_type(try_cast(body AS JSON), '$.state') = 'OBJECT', false)
            AND coalesce(json_exists(try_cast(body AS JSON), '$.state.temperature'), false) AS has_key,
        CASE WHEN is_object AND json_type(try_cast(body AS JSON), '$.state.temperature') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(try_cast(body AS JSON), '$.state.temperature')::VARCHAR AS INTEGER) END AS raw
    FROM parsed
)
SELECT seq, device, cycle, sensor_id, polled_at, status, raw, has_key,
    CASE WHEN status <> 200 THEN 'bad_status'
         WHEN NOT is_object THEN 'bad_json'
         WHEN NOT has_key THEN 'no_temperature' END AS reject_reason
FROM keyed
