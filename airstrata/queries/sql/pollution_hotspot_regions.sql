-- uses: scored
WITH RECURSIVE hot AS (
    SELECT
        reading_day, floor(latitude * 2)::BIGINT AS cell_y, floor(longitude * 2)::BIGINT AS cell_x,
        avg(aqi) AS mean_aqi
    FROM scored
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY ALL
    HAVING mean_aqi > 150
),
reach AS (
    SELECT *, cell_y AS y, cell_x AS x FROM hot
    UNION
    SELECT reach.* EXCLUDE (y, x), hot.cell_y, hot.cell_x
    FROM reach
    JOIN hot ON hot.reading_day = reach.reading_day
        AND abs(hot.cell_y - y) <= 1 AND abs(hot.cell_x - x) <= 1
)
SELECT
    reading_day, cell_y, cell_x, mean_aqi,
    min([y, x])[1] AS region_y, min([y, x])[2] AS region_x, count(*) AS region_cells
FROM reach
GROUP BY ALL
