-- uses: scored_fetches, text_markers
SELECT fetch_id, id, community, fetched_at, combined_sentiment, joy, anger, fear, surprise, stance
FROM scored_fetches JOIN text_markers USING (text_key)
