SELECT night AS stay_date, days_ahead, count(*) FILTER (created_at::DATE <= night - days_ahead) AS booked_stays,
       count(*) AS final_stays, booked_stays / final_stays AS booked_share
FROM $stay_nights, unnest([0, 7, 14, 30, 60, 90]) AS horizons(days_ahead)
WHERE created_at IS NOT NULL
GROUP BY night, days_ahead
