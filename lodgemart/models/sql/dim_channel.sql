SELECT md5(coalesce(channel_code, '<null>')) AS channel_key, * REPLACE (ifnull(fee_rate, 0)::DECIMAL(5, 4) AS fee_rate)
FROM $stg_channels LEFT JOIN channel_fee_rates USING (channel_code)
