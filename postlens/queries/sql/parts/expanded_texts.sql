-- uses: raw_texts, emoji_texts
-- Texts, before and after emoji replacement, with contractions spelled out. There are no
-- look-arounds here, so a match or a word takes the apostrophe after it along and gives it back.
WITH runs AS (
    SELECT text_key, unnest(parts) AS run, generate_subscripts(parts, 1) AS place
    FROM (SELECT md5(raw) AS text_key,
                 regexp_extract_all(raw, '[\pL\p{Nd}_''’]+|[^\pL\p{Nd}_''’]+') || [''] AS parts
          FROM (SELECT raw FROM raw_texts UNION SELECT text FROM emoji_texts))
), listed AS (
    SELECT string_agg(short_form, '|' ORDER BY length(short_form) DESC) AS forms FROM contractions
), folded AS (
    SELECT run,
           translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ’', 'abcdefghijklmnopqrstuvwxyz''') AS plain
    FROM (SELECT DISTINCT run FROM runs)
), pieces AS (
    SELECT run, forms, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (SELECT run, forms,
                 regexp_extract_all(plain, '(?:' || forms || ')(?:''|$)|[^'']+''?|''') AS parts
          FROM folded, listed
          WHERE EXISTS (FROM contractions WHERE contains(plain, short_form)))
), located AS (
    SELECT run, place, regexp_extract(piece, '^(' || forms || ')''?$', 1) AS short_form,
           right(left(run, (sum(length(piece)) OVER (PARTITION BY run ORDER BY place))::INT),
                 length(piece)) AS original
    FROM pieces
), rewritten AS (
    SELECT run, count(long_form) AS n_replaced,
           string_agg(coalesce(long_form || substr(original, length(short_form) + 1), original),
                      '' ORDER BY place) AS spelled
    FROM located LEFT JOIN contractions USING (short_form)
    GROUP BY run
)
SELECT text_key, coalesce(sum(n_replaced), 0) AS n_replaced,
       string_agg(coalesce(spelled, run), '' ORDER BY place) AS text
FROM runs LEFT JOIN rewritten USING (run)
GROUP BY text_key
