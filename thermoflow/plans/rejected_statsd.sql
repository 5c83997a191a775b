-- StatsD lines the collector rejects, with the reason.
WITH trimmed AS (
    SELECT seq, received_at, line, trim(line) AS l FROM statsd_lines
), split AS (
    SELECT seq, received_at, line, l,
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
)
SELECT seq, line, reject_reason AS reason FROM events WHERE reject_reason IS NOT NULL
