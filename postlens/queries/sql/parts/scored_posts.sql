-- uses: keyed_posts, text_scores
WITH keyed AS (FROM keyed_posts)
-- include: blend_scores
