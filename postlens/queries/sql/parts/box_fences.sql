-- Adds quartiles and fences to the rows of `points`, which have an `owner` and a value `x`.
SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
       x < low - 1e-9 OR x > high + 1e-9 AS is_outlier
FROM points
JOIN (SELECT owner, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3
      FROM points GROUP BY owner) USING (owner)
