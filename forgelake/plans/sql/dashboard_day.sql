CAST(make_timestamp(epoch_us(created_at)) + INTERVAL 8 HOUR AS DATE)
