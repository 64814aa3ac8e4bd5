-- uses: listed_posts
-- Every title and body of every input, once. Later parts know a text by its digest.
SELECT DISTINCT coalesce(unnest([title, selftext]), '') AS raw
FROM (SELECT title, selftext FROM posts
      UNION ALL SELECT title, selftext FROM post_fetches
      UNION ALL SELECT title, selftext FROM listed_posts)
