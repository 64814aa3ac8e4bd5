-- uses: scored_posts
WITH points AS (SELECT {community: community} AS owner, combined_sentiment AS x FROM scored_posts)
-- include: box_summaries
