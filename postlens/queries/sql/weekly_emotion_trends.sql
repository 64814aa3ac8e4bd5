-- uses: keyed_posts, text_markers
WITH weekly AS (
    SELECT community, week_start, emotion, count(*) AS n_posts, avg(n) AS emotion_mean
    FROM (SELECT community, date_trunc('week', created_utc)::DATE AS week_start,
                 unnest(['joy', 'anger', 'fear', 'surprise']) AS emotion,
                 unnest([joy, anger, fear, surprise]) AS n
          FROM keyed_posts JOIN text_markers USING (text_key))
    GROUP BY ALL
)
SELECT this.*, this.emotion_mean - earlier.emotion_mean AS weekly_change
FROM weekly AS this LEFT JOIN weekly AS earlier
    ON earlier.community = this.community AND earlier.emotion = this.emotion
    AND earlier.week_start = this.week_start - 7
