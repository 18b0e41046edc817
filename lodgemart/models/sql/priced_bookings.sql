SELECT *, date_diff('day', check_in_date, check_out_date)::INTEGER AS nights,
       round(gross_amount * fee_rate, 2)::DECIMAL(12, 2) AS channel_fee,
       round(gross_amount - gross_amount * fee_rate, 2)::DECIMAL(12, 2) AS net_revenue
FROM (
    SELECT *, coalesce((SELECT any_value(fee_rate) FROM channel_fee_rates WHERE channel_code = staged.channel_code), 0)
              ::DECIMAL(5, 4) AS fee_rate
    FROM $stg_bookings AS staged
)
