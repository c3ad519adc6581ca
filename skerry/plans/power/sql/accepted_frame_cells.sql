WITH latest AS (
    SELECT * FROM unit_frames QUALIFY row_number() OVER (PARTITION BY country, day ORDER BY frame_id DESC) = 1
), columns AS (
    SELECT country, day, hours, generate_subscripts(labels, 1) AS number,
           trim(coalesce(array_to_string(list_filter(unnest(labels), lambda level: level <> ''), ' | '), ''),
               ' ') AS label
    FROM latest
    WHERE len(labels) > 0 AND len(hours) > 0 AND hours::VARCHAR NOT ILIKE '%UnboundLocalError%'
)
SELECT timezone('UTC', entry.datetime) AS datetime, country,
       trim(replace(split_part(label, ' | ', 1), 'Actual Aggregated', ''), ' ') AS type,
       CASE WHEN contains(label, ' | ') THEN label[instr(label, ' | ') + 3:] ELSE 'Unknown' END AS generation_unit,
       {{finite_value entry.cells[number]}} AS generation_mw, day
FROM (SELECT country, day, number, label, unnest(hours) AS entry FROM columns)
