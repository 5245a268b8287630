dated AS (
    SELECT *,
        coalesce(try_strptime(datetime, '%Y-%m-%d %H:%M:%S'),
                 try_strptime(datetime, '%m/%d/%Y %H:%M:%S'),
                 try_strptime(datetime, '%m/%d/%Y %I:%M:%S %p')) AS wall_time
    FROM decoded
)
