SELECT property_id, night AS stay_date, count(*) AS stays,
       sum(if(night = check_in_date, cents - share * (nights - 1), share))::BIGINT * 0.01 AS net_revenue
FROM (SELECT *, (net_revenue * 100)::BIGINT AS cents, sign(cents) * (abs(cents) // nights) AS share FROM $stay_nights)
WHERE property_id IS NOT NULL AND gross_amount IS NOT NULL
GROUP BY ALL
