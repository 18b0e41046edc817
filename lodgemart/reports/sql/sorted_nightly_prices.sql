SELECT channel_code, year(check_in_date) AS year,
       list_sort(list(round(((gross_amount * 1000)::BIGINT // nights) * 0.001, 2))) AS prices
FROM $stays
WHERE nights > 0 AND gross_amount > 0
GROUP BY ALL
