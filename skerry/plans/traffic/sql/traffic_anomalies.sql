WITH centred AS (
    SELECT *, median(volume) OVER alike AS typical
    FROM {{counted_traffic_hours}}
    WHERE is_full
    WINDOW alike AS (PARTITION BY id, hour(clock), isodow(clock) > 5)
    QUALIFY count(*) OVER alike >= 10
)
SELECT id, time, volume, typical,
       median(abs(volume - typical)) OVER (PARTITION BY id, hour(clock), isodow(clock) > 5) AS spread,
       if(volume > typical, 'high', 'low') AS direction
FROM centred
QUALIFY abs(volume - typical) > 6 * greatest(spread, 1)
