SELECT * REPLACE (lower(channel_code) AS channel_code) FROM raw_channels
