WITH levels AS (
    SELECT id, date_trunc('month', day)::DATE AS month, avg(volume) AS level
    FROM {{traffic_daily_volumes}}
    WHERE complete AND id IN (SELECT id FROM stations WHERE kind = 'VEHICLE')
    GROUP BY ALL
), links AS (
    SELECT later.month, count(earlier.id) AS matched, sum(later.level) FILTER (earlier.id IS NOT NULL) AS now,
           sum(earlier.level) AS earlier_sum, CASE WHEN now > 0 AND earlier_sum > 0 THEN now / earlier_sum END AS link
    FROM levels AS later
    LEFT JOIN levels AS earlier ON earlier.id = later.id AND earlier.month = later.month - INTERVAL 1 MONTH
    GROUP BY later.month
)
SELECT month, matched, link, 100 * product(coalesce(link, 1)) OVER (ORDER BY month) AS traffic_index FROM links
