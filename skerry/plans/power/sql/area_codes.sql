WITH entries AS (
    SELECT page_id, unnest(list) AS entry, generate_subscripts(list, 1) AS number
    FROM (SELECT page_id, json_extract(body, '$[*]') AS list FROM registry_pages WHERE feed = 'area'
          AND json_valid(body))
), pieces AS (
    SELECT page_id, number, code, unnest(list) AS piece, generate_subscripts(list, 1) AS place
    FROM (
        SELECT *, entry ->> 'code' AS code,
               coalesce(string_split(nullif(entry ->> 'description', ''), ', '), [NULL]) AS list
        FROM entries
    )
)
SELECT code,
       arg_max(piece, place) FILTER (piece NOT LIKE '%|%') AS countryarea,
       arg_max(piece[5:], place) FILTER (piece LIKE 'BZN|%') AS bzn,
       arg_max(piece[5:], place) FILTER (piece LIKE 'BZA|%') AS bza,
       arg_max(piece[5:], place) FILTER (piece LIKE 'CTA|%') AS cta,
       arg_max(piece[5:], place) FILTER (piece LIKE 'MBA|%') AS mba,
       arg_max(piece[5:], place) FILTER (piece LIKE 'IBA|%') AS iba,
       arg_max(piece[5:], place) FILTER (piece LIKE 'IPA|%') AS ipa,
       arg_max(piece[5:], place) FILTER (piece LIKE 'LFA|%') AS lfa,
       arg_max(piece[5:], place) FILTER (piece LIKE 'LFB|%') AS lfb,
       arg_max(piece[5:], place) FILTER (piece LIKE 'REG|%') AS reg,
       arg_max(piece[5:], place) FILTER (piece LIKE 'SCA|%') AS sca,
       arg_max(piece[5:], place) FILTER (piece LIKE 'SNA|%') AS sna
FROM pieces
GROUP BY page_id, number, code
