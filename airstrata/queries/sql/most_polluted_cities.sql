-- uses: scored, city_months
WITH ranks AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY mean_aqi DESC) AS city_rank
    FROM city_months
    WHERE city IS NOT NULL
)
SELECT
    this.month_start, this.country, this.state, this.city,
    this.city_rank, this.mean_aqi, this.scored_rows, earlier.city_rank AS previous_rank
FROM ranks AS this
LEFT JOIN ranks AS earlier ON earlier.month_start = this.month_start - INTERVAL 1 MONTH
    AND earlier.country IS NOT DISTINCT FROM this.country
    AND earlier.state IS NOT DISTINCT FROM this.state
    AND earlier.city IS NOT DISTINCT FROM this.city
WHERE this.city_rank <= 10
