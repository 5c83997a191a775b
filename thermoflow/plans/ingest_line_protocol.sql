-- One row per numeric field of each accepted line-protocol line.
WITH kept AS (
    SELECT file, line_no, line FROM metric_lines
    WHERE line IS NOT NULL AND trim(line) <> '' AND NOT starts_with(ltrim(line), '#')
), split AS (
    SELECT file, line_no, line,
        regexp_matches(line, '^((?:[^\\, ]|\\.)+)((?:,(?:[^\\, =]|\\.)+=(?:[^\\, =]|\\.)+)*) ((?:[^\\, =]|\\.)+=(?:"(?:[^"\\]|\\.)*"|[^,"\s]+)(?:,(?:[^\\, =]|\\.)+=(?:"(?:[^"\\]|\\.)*"|[^,"\s]+))*)(?: (-?[0-9]+))?$') AS ok,
        regexp_extract(line, '^((?:[^\\, ]|\\.)+)((?:,(?:[^\\, =]|\\.)+=(?:[^\\, =]|\\.)+)*) ((?:[^\\, =]|\\.)+=(?:"(?:[^"\\]|\\.)*"|[^,"\s]+)(?:,(?:[^\\, =]|\\.)+=(?:"(?:[^"\\]|\\.)*"|[^,"\s]+))*)(?: (-?[0-9]+))?$', 1) AS meas,
        regexp_extract(line, '^((?:[^\\, ]|\\.)+)((?:,(?:[^\\, =]|\\.)+=(?:[^\\, =]|\\.)+)*) ((?:[^\\, =]|\\.)+=(?:"(?:[^"\\]|\\.)*"|[^,"\s]+)(?:,(?:[^\\, =]|\\.)+=(?:"(?:[^"\\]|\\.)*"|[^,"\s]+))*)(?: (-?[0-9]+))?$', 2) AS tag_text,
        regexp_extract(line, '^((?:[^\\, ]|\\.)+)((?:,(?:[^\\, =]|\\.)+=(?:[^\\, =]|\\.)+)*) ((?:[^\\, =]|\\.)+=(?:"(?:[^"\\]|\\.)*"|[^,"\s]+)(?:,(?:[^\\, =]|\\.)+=(?:"(?:[^"\\]|\\.)*"|[^,"\s]+))*)(?: (-?[0-9]+))?$', 3) AS field_text,
        regexp_extract(line, '^((?:[^\\, ]|\\.)+)((?:,(?:[^\\, =]|\\.)+=(?:[^\\, =]|\\.)+)*) ((?:[^\\, =]|\\.)+=(?:"(?:[^"\\]|\\.)*"|[^,"\s]+)(?:,(?:[^\\, =]|\\.)+=(?:"(?:[^"\\]|\\.)*"|[^,"\s]+))*)(?: (-?[0-9]+))?$', 4) AS time_text
    FROM kept
), lists AS (
    SELECT *,
        list_transform(regexp_extract_all(tag_text, ',((?:[^\\, =]|\\.)+)=((?:[^\\, =]|\\.)+)', 1), lambda x: regexp_replace(x, '\\([, =])', '\1', 'g')) AS tag_keys,
        list_transform(regexp_extract_all(tag_text, ',((?:[^\\, =]|\\.)+)=((?:[^\\, =]|\\.)+)', 2), lambda x: regexp_replace(x, '\\([, =])', '\1', 'g')) AS tag_vals,
        list_transform(regexp_extract_all(field_text, '(?:^|,)((?:[^\\, =]|\\.)+)=((?:"(?:[^"\\]|\\.)*"|[^,"\s]+))', 1), lambda x: regexp_replace(x, '\\([, =])', '\1', 'g')) AS field_keys,
        regexp_extract_all(field_text, '(?:^|,)((?:[^\\, =]|\\.)+)=((?:"(?:[^"\\]|\\.)*"|[^,"\s]+))', 2) AS field_vals,
        CASE WHEN time_text = '' THEN epoch_ns(TIMESTAMPTZ '2026-03-15 00:00:00+00') ELSE try_cast(time_text AS BIGINT) END AS t_ns
    FROM split
), checked AS (
    SELECT *,
        CASE WHEN NOT ok OR t_ns IS NULL THEN 'malformed'
             WHEN len(list_distinct(tag_keys)) <> len(tag_keys) THEN 'duplicate_tag'
             WHEN NOT list_bool_and(list_transform(field_vals, lambda v: regexp_matches(v, '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$') OR regexp_matches(v, '^[-+]?[0-9]+i$')
                    OR regexp_matches(v, '^(?:t|T|true|True|TRUE|f|F|false|False|FALSE)$') OR regexp_matches(v, '^".*"$'))) THEN 'bad_value'
             WHEN NOT list_bool_or(list_transform(field_vals, lambda v: regexp_matches(v, '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$') OR regexp_matches(v, '^[-+]?[0-9]+i$'))) THEN 'no_numeric_field'
        END AS reason
    FROM lists
), fields AS (
    SELECT file, line_no,
        regexp_replace(meas, '\\([, =])', '\1', 'g') AS measurement,
        map_from_entries(list_zip(tag_keys, tag_vals)) AS tags,
        array_to_string(list_transform(list_sort(list_zip(tag_keys, tag_vals)),
            lambda e: regexp_replace(e[1], '([, =])', '\\\1', 'g') || '=' || regexp_replace(e[2], '([, =])', '\\\1', 'g')), ',') AS series,
        unnest(field_keys) AS field, unnest(field_vals) AS v, t_ns AS time_ns
    FROM checked WHERE reason IS NULL
), points AS (
    SELECT file, line_no, measurement, tags, series, field,
        CASE WHEN regexp_matches(v, '^[-+]?[0-9]+i$') THEN rtrim(v, 'i')::BIGINT::DOUBLE ELSE v::DOUBLE END AS value,
        time_ns, make_timestamp(time_ns // 1000) AS time
    FROM fields
    WHERE regexp_matches(v, '^[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?$') OR regexp_matches(v, '^[-+]?[0-9]+i$')
)
SELECT file, line_no, measurement, tags, series, field, value, time_ns, time FROM points
