-- uses: normalize_posts
SELECT *, md5(coalesce(title, '')) AS title_key, md5(coalesce(selftext, '')) AS text_key
FROM normalize_posts
