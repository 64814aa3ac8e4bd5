-- uses: post_mentions, keyed_posts
WITH weekly AS (
    SELECT date_trunc('week', created_utc)::DATE AS week_start, entity, count(*) AS n_posts
    FROM post_mentions JOIN keyed_posts USING (id) GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(earlier.n_posts, 0) AS previous_posts,
           this.n_posts - previous_posts AS rise
    FROM weekly AS this LEFT JOIN weekly AS earlier
        ON earlier.entity = this.entity AND earlier.week_start = this.week_start - 7
)
SELECT week_start,
       (row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, entity))::INT AS trend_rank,
       entity, n_posts, previous_posts, rise
FROM compared WHERE rise > 0
QUALIFY trend_rank <= 10
