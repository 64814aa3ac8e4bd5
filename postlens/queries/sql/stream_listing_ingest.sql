-- uses: listed_posts
SELECT * EXCLUDE (page_no, fetched_at, is_collected) FROM listed_posts
