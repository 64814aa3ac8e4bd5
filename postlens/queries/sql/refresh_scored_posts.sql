-- uses: current_posts, scored_posts
SELECT id, latest.community, latest.score, latest.combined_sentiment,
       archived.combined_sentiment AS previous_sentiment,
       CASE WHEN archived.id IS NULL THEN 'new'
            WHEN latest.title IS DISTINCT FROM archived.title
                 OR latest.selftext IS DISTINCT FROM archived.selftext THEN 'rescored'
            ELSE 'reused' END AS refresh_action
FROM current_posts AS latest LEFT JOIN scored_posts AS archived USING (id)
