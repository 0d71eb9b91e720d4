"""Naive DuckDB SQL reference implementations of the corpus queries, suitable for small tables only."""

from orderloom.llm.queries import BLOCKED_DOMAINS, URL_RULES

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LOWER_TEXT = _LOWER.format("coalesce(text, '')")

BENCHMARK_CONTAMINATION = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(10, len(words)) AS size
    FROM benchmark WHERE size > 0
), test_windows AS (
    SELECT item_id,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS gram
    FROM items
), doc_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs
), ahead AS (
    SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
           AS words
    FROM doc_words
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS hit
    FROM ahead JOIN (SELECT DISTINCT size FROM items) ON size <= len(words)
    JOIN test_windows ON gram = array_to_string(words[1:size], ' ')
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

ARCHIVED_PAGES = r"""
WITH typed AS (
    SELECT page_id, url, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           CASE WHEN payload_bytes >= 100 AND first_id < page_id THEN first_id END AS refers_to,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type,
           e'HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ' || payload_bytes
           || e'\r\n\r\n' || if(refers_to IS NULL, payload, '') AS block
    FROM pages
)
SELECT page_id, payload_bytes, sha256(payload) AS payload_digest, record_type, refers_to, sha256(concat_ws(e'\r\n',
    'WARC/1.1', 'WARC-Type: ' || record_type, 'WARC-Record-ID: <urn:page:' || page_id || '>',
    'WARC-Date: 1970-01-01T00:00:00Z',
    'WARC-Target-URI: ' || coalesce(replace(replace(url, e'\r', '%0D'), e'\n', '%0A'), 'about:blank'),
    'WARC-Payload-Digest: sha256:' || sha256(payload),
    if(refers_to IS NULL, NULL, 'WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest'),
    'WARC-Refers-To: <urn:page:' || refers_to || '>', 'Content-Type: application/http; msgtype=response',
    'Content-Length: ' || strlen(block), '', block)) AS record_sha256
FROM typed
"""

URL_VERDICTS = f"""
WITH rules (host, path, verdict) AS (
    VALUES {", ".join(map(str, URL_RULES))}
), parsed AS (
    SELECT page_id, {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), longest AS (
    SELECT page_id, p.host, p.path, arg_max(r, len(r.host || r.path)) AS best,
           rtrim(regexp_replace(string_split(p.host, '@')[-1], ':[0-9]*$', ''), '.') AS site
    FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    GROUP BY ALL
)
SELECT page_id, host, path, best.host || best.path AS rule, coalesce(best.verdict, if(
    list_bool_or([ends_with('.' || site, '.' || blocked) FOR blocked IN {list(BLOCKED_DOMAINS)}]), 'block', 'allow'
)) AS verdict
FROM longest
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE doc_words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later,
                                      lead(word, 3) OVER later, lead(word, 4) OVER later) AS shingle
    FROM doc_words WINDOW later AS (PARTITION BY doc_id ORDER BY start) QUALIFY start <= greatest(1, n_words - 4)
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""
