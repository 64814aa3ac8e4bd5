-- uses: keyed_fetches, text_scores
WITH keyed AS (FROM keyed_fetches)
-- include: blend_scores
