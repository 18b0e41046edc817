SELECT *
FROM (SELECT *, unnest(range(check_in_date, check_out_date, INTERVAL 1 DAY))::DATE AS night FROM $stays)
WHERE year(night) BETWEEN 2024 AND 2026
