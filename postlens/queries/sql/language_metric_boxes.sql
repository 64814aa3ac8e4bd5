-- uses: language_metrics
WITH points AS (
    SELECT {community: community, metric: metric} AS owner, x
    FROM (FROM language_metrics JOIN posts USING (id))
    UNPIVOT (x FOR metric
             IN (subjectivity, readability_score, avg_sentence_length, formality_score))
)
-- include: box_summaries
