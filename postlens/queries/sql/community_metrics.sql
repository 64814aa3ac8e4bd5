-- uses: timeframe_metrics
SELECT * EXCLUDE (timeframe) FROM timeframe_metrics WHERE timeframe = 'all'
