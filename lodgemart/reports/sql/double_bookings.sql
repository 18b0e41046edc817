WITH stay AS $distinct_stays
SELECT this.booking_id, this.property_id, this.check_in, this.check_out, count(*) - 1 AS overlapping_stays
FROM stay AS this
JOIN stay AS other
    ON this.property_id = other.property_id AND this.check_in < other.check_out AND other.check_in < this.check_out
GROUP BY ALL
HAVING count(*) > 1
