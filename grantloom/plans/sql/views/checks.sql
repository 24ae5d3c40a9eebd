-- Release-feed checks with their versions. A feed that ends in its closing tag is taken to be well formed.
SELECT check_id, source_id, programme, checked_at, len(items)::INTEGER AS item_count,
       try_strptime(regexp_extract(items[-1], '<pubDate>..., (.*?)</pubDate>', 1), '%d %b %Y %H:%M:%S %z')
           AS published_at
FROM (
    SELECT *, CASE WHEN regexp_matches(rss, '</rss>\s*$')
                   THEN regexp_extract_all(rss, '(?s)<item>.*?</item>') END AS items
    FROM release_feeds)
