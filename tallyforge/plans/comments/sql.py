"""DuckDB SQL implementations of the comment queries."""

_WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\p{Z}"
_COMMENT_JSON_PATH = "$.snippet.topLevelComment.snippet"

_COMMENTS_CTE = f"""
pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS answer,
           coalesce(json_type(answer, '$.items') = 'ARRAY', false) AS readable
    FROM comment_pages
),
items AS (
    SELECT page_id, video_id, fetched_at,
           unnest(range(json_array_length(answer, '$.items')::BIGINT))::INT AS item_no,
           unnest(json_extract(answer, '$.items[*]')) AS item
    FROM pages WHERE readable
),
comments AS (
    SELECT page_id, item_no, video_id, item ->> '$.id' AS comment_id,
           item ->> '{_COMMENT_JSON_PATH}.authorDisplayName' AS author,
           item ->> '{_COMMENT_JSON_PATH}.textDisplay' AS raw_text,
           item ->> '{_COMMENT_JSON_PATH}.publishedAt' AS published_at, fetched_at
    FROM items
),
cleaning AS (
    SELECT *, regexp_replace(raw_text, '<[^>]+>', '', 'g') AS untagged,
           regexp_replace(untagged, 'http[^{_WHITESPACE_CHARS}]+', '', 'g') AS unlinked,
           regexp_replace(unlinked, '[^a-zA-Zа-яА-ЯіІїЇєЄґҐ{_WHITESPACE_CHARS}''.,!?-]', '', 'g') AS plain,
           regexp_replace(plain, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g') AS text
    FROM comments
),
cleaned AS (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY page_id, item_no) AS comment_no
    FROM cleaning WHERE text <> ''
)"""

SCORED_CTE = rf"""{_COMMENTS_CTE},
tokens AS (
    SELECT page_id, item_no, video_id, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT *, regexp_extract_all(lower(text), '[\pL'']+') AS words FROM cleaned)
),
contexts AS (
    SELECT *, lag(CASE WHEN isfinite(intensity) THEN intensity END) OVER reading AS boost,
           lag(word) OVER reading AS back1, lag(word, 2) OVER reading AS back2
    FROM tokens LEFT JOIN sentiment_lexicon USING (word)
    WINDOW reading AS (PARTITION BY page_id, item_no ORDER BY place)
),
hits AS (
    SELECT *, coalesce(
               regexp_full_match(if(boost IS NULL, back1, back2), 'no|not|never|.*n''t'), false
           ) AS negated,
           greatest(least(polarity * coalesce(boost, 1) * if(negated, -0.5, 1), 1), -1) AS worth
    FROM contexts WHERE isfinite(polarity)
),
means AS (SELECT page_id, item_no, avg(worth) AS mean FROM hits GROUP BY page_id, item_no),
scored AS (
    SELECT *, CASE WHEN abs(mean) > 1e-9 THEN mean ELSE 0 END AS sentiment_score,
           CASE sign(sentiment_score) WHEN 1 THEN 'positive' WHEN -1 THEN 'negative'
                ELSE 'neutral' END AS sentiment_label
    FROM cleaned LEFT JOIN means USING (page_id, item_no)
),
newest AS (
    SELECT * FROM scored WHERE comment_id IS NOT NULL
    QUALIFY comment_no = max(comment_no) OVER (PARTITION BY video_id, comment_id)
)"""

SHARE_AGGREGATES = ", ".join(
    f"coalesce(avg((sentiment_label = '{label}')::INT), 0) AS {label}_share"
    for label in ("positive", "negative", "neutral")
)

COMMENTS_FLATTEN = f"WITH {_COMMENTS_CTE} SELECT * EXCLUDE (fetched_at) FROM comments"

COMMENT_FETCH_AUDIT = f"""
WITH {_COMMENTS_CTE},
states AS (
    SELECT video_id, count(*) AS page_count, count(*) FILTER (readable) AS readable_pages,
           count(*) FILTER (NOT readable AND json_type(answer, '$.error') = 'OBJECT')
               AS error_pages,
           page_count - readable_pages - error_pages AS broken_pages
    FROM pages GROUP BY video_id
)
SELECT states.*, count(item_no) AS item_count,
       count(item_no) - count(comment_id) AS items_without_id,
       count(comment_id) - count(DISTINCT comment_id) AS repeated_items
FROM states LEFT JOIN comments USING (video_id) GROUP BY ALL
"""

COMMENT_PAGE_CHAIN = f"""
WITH RECURSIVE {_COMMENTS_CTE},
links AS (
    SELECT page_id, video_id, page_token, readable,
           CASE WHEN readable THEN answer ->> '$.nextPageToken' END AS next_token,
           count(*) OVER (PARTITION BY video_id) AS video_pages
    FROM pages
),
walk AS (
    SELECT page_id, video_id, next_token, 1::BIGINT AS page_no FROM links WHERE page_token IS NULL
    UNION
    SELECT links.page_id, links.video_id, links.next_token, page_no + 1
    FROM walk JOIN links ON links.video_id = walk.video_id AND page_token = walk.next_token
    WHERE page_no < video_pages
)
SELECT page_id, video_id,
       (SELECT min(page_no) FROM walk WHERE walk.page_id = links.page_id) AS page_no,
       next_token IS NOT NULL AND NOT EXISTS (
           FROM links AS later
           WHERE later.video_id = links.video_id AND later.page_token = links.next_token
             AND later.readable
       ) AS next_missing
FROM links
"""

COMMENTS_UPSERT = f"""
WITH {_COMMENTS_CTE}
SELECT video_id, comment_id, author, raw_text, published_at, page_id,
       min(fetched_at) OVER versions AS first_fetched_at,
       max(fetched_at) OVER versions AS last_fetched_at
FROM comments WHERE comment_id IS NOT NULL
WINDOW versions AS (PARTITION BY video_id, comment_id)
QUALIFY row_number() OVER (versions ORDER BY page_id DESC, item_no DESC) = 1
"""

COMMENTS_CLEAN_TEXT = f"""
WITH {_COMMENTS_CTE} SELECT page_id, item_no, video_id, comment_id, text FROM cleaned
"""

COMMENTS_FIRST_PER_VIDEO = f"""
WITH {_COMMENTS_CTE}
SELECT video_id, comment_no, comment_id, author, text, published_at
FROM cleaned WHERE comment_no <= 100
"""

COMMENT_SENTIMENT_SCORES = f"""
WITH {SCORED_CTE}
SELECT page_id, item_no, video_id, comment_id, sentiment_score, sentiment_label FROM scored
"""

COMMENT_SENTIMENT_EXPORT = f"""
WITH {SCORED_CTE}
SELECT video_id, comment_no, comment_id, text, sentiment_score, sentiment_label
FROM scored WHERE comment_no <= 2000
"""

VIDEO_SENTIMENT_SUMMARY = f"""
WITH {SCORED_CTE}
SELECT video_id, count(comment_no) AS comment_count, {SHARE_AGGREGATES}
FROM (SELECT DISTINCT video_id FROM comment_pages)
LEFT JOIN (FROM scored WHERE comment_no <= 2000) USING (video_id)
GROUP BY video_id
"""

SENTIMENT_DAILY_TREND = f"""
WITH {SCORED_CTE},
dated AS (SELECT *, try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') AS moment FROM newest)
SELECT video_id, moment::DATE AS published_date, count(*) AS comment_count,
       avg(sentiment_score) AS mean_score, {SHARE_AGGREGATES}
FROM dated WHERE strftime(moment, '%Y-%m-%dT%H:%M:%SZ') = published_at AND year(moment) > 0
GROUP BY video_id, published_date
"""

AUTHOR_SENTIMENT_SUMMARY = f"""
WITH {SCORED_CTE}
SELECT author, count(*) AS comment_count, count(DISTINCT video_id) AS video_count,
       avg(sentiment_score) AS mean_score, {SHARE_AGGREGATES}
FROM newest WHERE author <> '' GROUP BY author
"""

VIDEO_EXTREME_COMMENTS = f"""
WITH {SCORED_CTE}
SELECT video_id, sentiment_label,
       row_number() OVER (
           PARTITION BY video_id, sentiment_label
           ORDER BY round(abs(sentiment_score), 9) DESC, page_id, item_no
       )::INT AS place,
       comment_id, text, sentiment_score
FROM newest WHERE sentiment_label <> 'neutral' QUALIFY place <= 5
"""

SENTIMENT_WORD_IMPACT = f"""
WITH {SCORED_CTE}
SELECT word, count(worth) AS hit_count,
       count(DISTINCT (page_id, item_no)) FILTER (worth IS NOT NULL) AS comment_count,
       count(DISTINCT video_id) AS video_count, count(*) FILTER (negated) AS negated_count,
       avg(worth) AS mean_value
FROM sentiment_lexicon LEFT JOIN hits USING (word)
WHERE isfinite(sentiment_lexicon.polarity) GROUP BY word
"""

UNSCORED_FREQUENT_WORDS_APPROX = f"""
WITH {SCORED_CTE}
SELECT word, count(*) AS count_estimate
FROM tokens ANTI JOIN sentiment_lexicon USING (word)
GROUP BY word QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
"""
