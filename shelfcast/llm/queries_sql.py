"""DuckDB SQL equivalents of the corpus queries that can be expressed in plain SQL."""

ARCHIVED_PAGES = r"""
    WITH captures AS (
        SELECT page_id, coalesce(html, '') AS payload,
               min(page_id) OVER (PARTITION BY payload) AS first_id,
               strlen(payload) >= 100 AND page_id > first_id AS is_revisit,
               regexp_replace(lower(trim(coalesce(url, ''))),
                              '^([a-z][a-z0-9+.-]*://)?([^/?#@]*@)?(www\d*\.)?', '') AS address,
               regexp_extract(address, '([^/?#:]*)([^/?#]*)/?([^?#]*)\??([^#]*)',
                              ['host', 'port', 'path', 'query']) AS part
        FROM pages)
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(is_revisit, 'revisit', 'response') AS record_type,
           if(is_revisit, first_id, NULL) AS refers_to,
           concat(array_to_string(list_reverse(string_split(part.host, '.')), ','),
                  if(part.port IN (':80', ':443'), '', part.port), ')/', part.path,
                  nullif('?' || array_to_string(list_sort(string_split(part.query, '&')), '&'), '?')
           ) AS url_key,
           row_number() OVER (ORDER BY url_key, page_id) AS position,
           row_number() OVER (PARTITION BY url_key ORDER BY page_id) AS capture_number
    FROM captures"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (
        SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS width
        FROM benchmark),
    windows AS (
        SELECT item, width,
               unnest([array_to_string(words[n:n + width - 1], ' ')
                       FOR n IN range(1, len(words) - width + 2)]) AS phrase
        FROM items WHERE width > 0),
    placed AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
    ahead AS (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place
                                ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
        FROM placed),
    phrases AS (
        SELECT doc_id, place, array_to_string(words[1:width], ' ') AS phrase
        FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)),
    hits AS (
        SELECT doc_id, item, unnest(range(place, place + width)) AS place
        FROM phrases JOIN windows USING (phrase))
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""
