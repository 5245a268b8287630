WITH times AS (
    SELECT batch_code, sample_time,
        count(*) FILTER (WHERE v < 220 OR v > 282) AS samples,
        min(v) FILTER (WHERE v < 220 OR v > 282) AS low, max(v) FILTER (WHERE v < 220 OR v > 282) AS high
    FROM (SELECT DISTINCT *, "T_data_1_1" AS v FROM process_samples)
    WHERE v >= 0 AND NOT isnan(v)
    GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY batch_code ORDER BY sample_time)
            - row_number() OVER (PARTITION BY batch_code, samples > 0 ORDER BY sample_time) AS run
    FROM times
)
SELECT batch_code, min(sample_time) AS first_time, max(sample_time) AS last_time, CAST(sum(samples) AS BIGINT) AS samples,
    min(low) AS min_value, max(high) AS max_value
FROM placed WHERE samples > 0 GROUP BY batch_code, run
