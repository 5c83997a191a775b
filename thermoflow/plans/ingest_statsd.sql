-- Accepted StatsD lines as typed events with normalised names and collector tags.
WITH trimmed AS (
    SELECT seq, received_at, trim(line) AS l FROM statsd_lines
), split AS (
    SELECT seq, received_at, l,
        regexp_matches(l, '^([^,:|]+)((?:,[^,=:|]+=[^,=:|]+)*):([^|]+)\|([^|]+)(?:\|@([^|]+))?$') AS ok,
        regexp_extract(l, '^([^,:|]+)((?:,[^,=:|]+=[^,=:|]+)*):([^|]+)\|([^|]+)(?:\|@([^|]+))?$', 1) AS name,
        regexp_extract(l, '^([^,:|]+)((?:,[^,=:|]+=[^,=:|]+)*):([^|]+)\|([^|]+)(?:\|@([^|]+))?$', 2) AS tag_text,
        regexp_extract(l, '^([^,:|]+)((?:,[^,=:|]+=[^,=:|]+)*):([^|]+)\|([^|]+)(?:\|@([^|]+))?$', 3) AS v,
        regexp_extract(l, '^([^,:|]+)((?:,[^,=:|]+=[^,=:|]+)*):([^|]+)\|([^|]+)(?:\|@([^|]+))?$', 4) AS t,
        regexp_extract(l, '^([^,:|]+)((?:,[^,=:|]+=[^,=:|]+)*):([^|]+)\|([^|]+)(?:\|@([^|]+))?$', 5) AS rate
    FROM trimmed
), tagged AS (
    SELECT *,
        regexp_extract_all(tag_text, ',([^,=:|]+)=([^,=:|]+)', 1) AS keys,
        regexp_extract_all(tag_text, ',([^,=:|]+)=([^,=:|]+)', 2) AS vals,
        CASE t WHEN 'g' THEN 'gauge' WHEN 'c' THEN 'counter' WHEN 's' THEN 'set'
               WHEN 'ms' THEN 'timing' WHEN 'h' THEN 'histogram' END AS metric_type
    FROM split
), events AS (
    SELECT *,
        CASE WHEN NOT ok OR NOT (rate = '' OR regexp_matches(rate, '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$')) THEN 'malformed'
             WHEN len(list_distinct(keys)) <> len(keys) THEN 'duplicate_tag'
             WHEN metric_type IS NULL THEN 'unknown_type'
             WHEN t <> 's' AND NOT regexp_matches(v, '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$') THEN 'bad_value' END AS reject_reason
    FROM tagged
), accepted AS (
    SELECT seq, received_at,
        replace(name, '.', '_') AS measurement,
        map_from_entries(
            list_concat(
                list_filter(list_zip(keys, vals), lambda x: x[1] <> 'metric_type'),
                [('metric_type', metric_type)],
                CASE WHEN list_contains(keys, 'host') THEN [] ELSE [('host', 'collector-0')] END
            )
        ) AS tags,
        list_sort(list_transform(
            list_concat(
                list_filter(list_zip(keys, vals), lambda x: x[1] <> 'metric_type'),
                [('metric_type', metric_type)],
                CASE WHEN list_contains(keys, 'host') THEN [] ELSE [('host', 'collector-0')] END
            ), lambda x: x[1] || '=' || x[2])) AS sorted_pairs,
        metric_type,
        CASE WHEN t <> 's' THEN v::DOUBLE END AS value,
        CASE WHEN t = 's' THEN v END AS member,
        t = 'g' AND regexp_matches(v, '^[-+]') AS signed,
        CASE WHEN rate = '' THEN 1.0 ELSE rate::DOUBLE END AS sample_rate
    FROM events
    WHERE reject_reason IS NULL
), stamped AS (
    SELECT *, array_to_string(sorted_pairs, ',') AS series,
        make_timestamp((epoch_us(received_at) // 10000000 + 1) * 10000000) AS time
    FROM accepted
)
SELECT seq, received_at, measurement, tags, metric_type, value, member, signed, sample_rate FROM accepted
