WITH months AS (
    SELECT property_id, date_trunc('month', check_in_date) AS start, sum(net_revenue) AS net
    FROM $stays
    WHERE property_id IS NOT NULL AND check_in_date IS NOT NULL AND gross_amount IS NOT NULL
    GROUP BY ALL
)
SELECT property_id, strftime(this.start, '%Y-%m') AS month, this.net AS net_revenue,
       sum(other.net) FILTER (year(other.start) = year(this.start) AND other.start <= this.start) AS year_to_date,
       sum(other.net) FILTER (other.start = this.start - INTERVAL 1 YEAR) AS last_year,
       if(last_year > 0, (this.net - last_year)::DOUBLE / last_year, NULL) AS growth
FROM months AS this JOIN months AS other USING (property_id)
GROUP BY property_id, this.start, this.net
