FROM (SELECT DISTINCT * FROM main.raw_channels WHERE channel_code IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY lower(channel_code)) = 1
