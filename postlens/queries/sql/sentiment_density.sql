-- uses: analyzer_comparison
WITH curves AS (
    SELECT community, analyzer, stddev_samp(sentiment) * count(*) ^ -0.2 AS bandwidth,
           min(sentiment) - 2 * bandwidth AS low, max(sentiment) + 2 * bandwidth AS high
    FROM analyzer_comparison
    GROUP BY community, analyzer
    HAVING max(sentiment) - min(sentiment) >= 1e-9
), grid AS (
    SELECT *, low + (high - low) * grid_no / 99 AS grid_value
    FROM (SELECT *, unnest(range(100))::INT AS grid_no FROM curves)
)
SELECT community, analyzer, grid_no, grid_value, bandwidth,
       avg(exp(-(((grid_value - sentiment) / bandwidth) ^ 2) / 2) / (bandwidth * sqrt(2 * pi())))
           AS density
FROM grid JOIN analyzer_comparison USING (community, analyzer)
GROUP BY ALL
