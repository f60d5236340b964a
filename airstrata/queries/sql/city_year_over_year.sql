-- uses: scored, city_months
SELECT
    this.*,
    coalesce(earlier.scored_rows, 0) AS prior_rows,
    earlier.mean_aqi AS prior_mean_aqi,
    this.mean_aqi / earlier.mean_aqi AS ratio
FROM city_months AS this
LEFT JOIN city_months AS earlier ON earlier.month_start = this.month_start - INTERVAL 1 YEAR
    AND earlier.country IS NOT DISTINCT FROM this.country
    AND earlier.state IS NOT DISTINCT FROM this.state
    AND earlier.city IS NOT DISTINCT FROM this.city
