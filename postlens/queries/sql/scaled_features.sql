-- uses: prediction_features
SELECT id,
       coalesce((COLUMNS(* EXCLUDE (id)) - avg(COLUMNS(* EXCLUDE (id))) OVER ())
                / nullif(stddev_pop(COLUMNS(* EXCLUDE (id))) OVER (), 0), 0)
FROM (SELECT * EXCLUDE (combined_sentiment, engagement) FROM prediction_features)
