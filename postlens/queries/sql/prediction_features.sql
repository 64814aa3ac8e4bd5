-- uses: scored_posts, language_metrics
SELECT id, hour(created_utc)::INT AS post_hour, (isodow(created_utc) - 1)::INT AS day_of_week,
       subjectivity, readability_score, formality_score, 0e0 AS sarcasm_score,
       unnest(emotion_scores), combined_sentiment, score::DOUBLE * comments AS engagement
FROM scored_posts JOIN language_metrics USING (id)
