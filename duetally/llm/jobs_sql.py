"""DuckDB reference queries for the corpus jobs, run against views named after the input tables."""

from string import ascii_lowercase, ascii_uppercase

from duetally.llm.url_filter import BLOCKED_EXTENSIONS, BLOCKED_HOST_KEYWORDS

_LOWER_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

EXACT_COPIES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, {_LOWER_TEXT_SQL} AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""

NEAR_COPIES = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER onward,
        lead(word, 2) OVER onward, lead(word, 3) OVER onward, lead(word, 4) OVER onward) AS shingle
    FROM numbered
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), meetings AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM meetings JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

# The columns of rule_verdicts that do not depend on calibration.
BASE_STATISTICS = f"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           list_filter(string_split(body, chr(10)), lambda s: regexp_matches(s, {_WORD_PATTERN})) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM numbered
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n FROM repeated, range(8) shifts(shift)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
"""

FILTER_INTERACTIONS = f"""
WITH RECURSIVE orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter,
           left(filter_order, step - 1) AS earlier
    FROM orders, range(1, 6) numbers(step) WHERE length(filter_order) = 5
), worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, {_WORD_PATTERN}) AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM worded LEFT JOIN labels USING (doc_id)
), fates AS (
    SELECT *, contains(failed, letter) AS fails, translate(failed, earlier, '') != failed AS gone
    FROM judged, steps
)
SELECT part, filter_order, step,
       count(*) FILTER (NOT fails AND NOT gone) AS kept,
       count(*) FILTER (fails AND NOT gone) AS removed,
       count(*) FILTER (fails AND gone) AS redundant,
       count(*) FILTER (failed = letter) AS unique_fails,
       count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
       count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, step, letter
"""

URL_VERDICTS = rf"""
WITH parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)',
                                   ['host', 'path', 'query']) AS found
    FROM pages
), urls AS (
    SELECT page_id, translate(found.host, '{ascii_uppercase}', '{ascii_lowercase}') AS host,
           found.path AS path, found.query AS query
    FROM parts
), sites(site, section, decision) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), by_site AS (
    SELECT page_id, site || section AS rule, decision FROM urls
    JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, section)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), general(pattern, in_host, in_path, in_query) AS (
    SELECT '*^' || word || '^*', '(^|[^a-z0-9])' || word || '($|[^a-z0-9])', '', ''
    FROM unnest({BLOCKED_HOST_KEYWORDS}) words(word)
    UNION ALL
    SELECT '*/*.' || ending || '$', '', '\.' || ending || '$', ''
    FROM unnest({BLOCKED_EXTENSIONS}) endings(ending)
    UNION ALL
    VALUES ('*/*^wp-login.php$', '', '[^A-Za-z0-9]wp-login\.php$', ''),
           ('*/*^wp-admin/', '', '[^A-Za-z0-9]wp-admin/', ''),
           ('*/login$', '', '^/login$', ''), ('*/cart$', '', '^/cart$', ''),
           ('*/checkout$', '', '^/checkout$', ''),
           ('*?*^sessionid=', '', '', '[^A-Za-z0-9]sessionid='),
           ('*?*^PHPSESSID=', '', '', '[^A-Za-z0-9]PHPSESSID=')
), by_pattern AS (
    SELECT page_id, pattern FROM urls ANTI JOIN by_site USING (page_id)
    JOIN general ON regexp_matches(host, in_host) AND regexp_matches(path, in_path)
        AND regexp_matches(query, in_query)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(pattern) DESC, pattern DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(decision, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM urls LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
"""
