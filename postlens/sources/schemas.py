"""Explicit schemas for the input tables. Schema inference is never used."""

POST_FIELDS = (
    "title string, selftext string, score bigint, num_comments bigint, created_utc double, "
    "url string, author string, upvote_ratio double"
)
RAW_POST_SCHEMA = f"id string, community string, {POST_FIELDS}"
REQUIRED_POST_COLUMNS = ("id", "community", "created_utc")

# Schema of the normalized post table used for analysis; see `operators.posts.normalize`.
POST_SCHEMA = (
    "id string, community string, title string, selftext string, score bigint, comments bigint, "
    "created_utc timestamp_ntz, url string, author string, upvote_ratio double"
)

TABLE_SCHEMAS = {
    "posts": RAW_POST_SCHEMA,
    "post_fetches": f"fetch_id bigint, fetched_at timestamp_ntz, {RAW_POST_SCHEMA}",
    "listing_pages": (
        "page_id bigint, crawl_id bigint, community string, page_no int, "
        "fetched_at timestamp_ntz, http_status int, payload string"
    ),
    "run_requests": "request_id bigint, submitted_at timestamp_ntz, config string",
    "sarcasm_labels": "label_id bigint, post_id string, text_field string, sarcastic int",
    "lexicon": "token string, polarity double, subjectivity double, valence double",
    "modifiers": "token string, kind string, weight double, intensity double",
    "stop_words": "token string",
    "word_forms": "token string, lemma string, pos string",
    "gazetteer": "phrase string, entity_label string",
    "contractions": "short_form string, long_form string",
    "emoji_names": "emoji string, emoji_name string",
    "sarcasm_pieces": "piece string, embedding array<double>",
    "sarcasm_filters": (
        "filter_no bigint, left_weights array<double>, own_weights array<double>, "
        "right_weights array<double>, bias double, out_weight double"
    ),
    "tagger_weights": "task string, feature string, feature_value string, tag string, weight int",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string like those above."""
    return [field.split()[0] for field in schema.split(", ")]
