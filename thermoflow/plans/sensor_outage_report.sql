-- Unbroken runs of polls without a usable temperature, by device and sensor.
WITH polls AS (
    SELECT DISTINCT seq, device, sensor_id, polled_at, status, body FROM device_polls
), parsed AS (
    SELECT *,
        coalesce(json_type(try_cast(body AS JSON)) = 'OBJECT', false) AS is_object,
        coalesce(json_type(try_cast(body AS JSON), '$.state') = 'OBJECT', false)
            AND coalesce(json_exists(try_cast(body AS JSON), '$.state.temperature'), false) AS has_key,
        CASE WHEN json_type(try_cast(body AS JSON), '$.state.temperature') IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(try_cast(body AS JSON), '$.state.temperature')::VARCHAR AS INTEGER) END AS raw
    FROM polls
), marked AS (
    SELECT *,
        status = 200 AND is_object AND raw IS NOT NULL AND raw <> 0 AS usable,
        CASE WHEN status <> 200 THEN 'bad_status'
             WHEN NOT is_object THEN 'bad_json'
             WHEN NOT has_key THEN 'no_temperature'
             ELSE 'no_reading' END AS reason
    FROM parsed
), spells AS (
    -- Polls of one outage have the same number of usable polls before them.
    SELECT *,
        count_if(usable) OVER poll_order AS spell,
        min(CASE WHEN usable THEN polled_at END)
            OVER (PARTITION BY device, sensor_id ORDER BY polled_at, seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS back_at
    FROM marked
    WINDOW poll_order AS (PARTITION BY device, sensor_id ORDER BY polled_at, seq)
)
SELECT arg_min(seq, (polled_at, seq)) AS first_seq, device, sensor_id, min(polled_at) AS started, min(back_at) AS ended,
    count(*) AS polls, arg_min(reason, (polled_at, seq)) AS cause
FROM spells WHERE NOT usable GROUP BY device, sensor_id, spell
