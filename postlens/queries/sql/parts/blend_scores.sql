-- Adds sentiment to the rows of `keyed`.
SELECT keyed.*, head.polarity AS title_polarity, body.polarity AS text_polarity,
       head.hits AS title_hits, body.hits AS text_hits,
       head.compound AS title_compound, body.compound AS text_compound,
       head.is_rated OR body.is_rated AS is_rated,
       0.3 * title_polarity + 0.7 * text_polarity AS combined_polarity,
       0.3 * title_compound + 0.7 * text_compound AS combined_compound,
       0.5 * combined_polarity + 0.5 * combined_compound AS combined_sentiment
FROM keyed
JOIN text_scores AS head ON head.text_key = keyed.title_key
JOIN text_scores AS body ON body.text_key = keyed.text_key
