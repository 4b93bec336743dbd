"""Reference implementations of four jobs in plain DuckDB SQL, used as test oracles.

The queries compare all windows or pairs by brute force and assume that ids are unique.
"""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
items AS (
    SELECT id AS item_id, words, least(len(words), 10) AS width
    FROM split WHERE kind = 'item' AND len(words) > 0
),
item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i : i + width - 1], ' ')
                            FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items
),
document_windows AS (
    SELECT id, width, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM split, (SELECT DISTINCT width FROM items) WHERE kind = 'document'
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT id, item_id, unnest(range(place, place + width)) AS word
          FROM document_windows JOIN item_windows USING (passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE kind = 'document'
"""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS place,
           unnest([array_to_string(words[i : i + 12], ' ')
                   FOR i IN range(1, len(words) - 11)]) AS passage
    FROM split
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place
          FROM split) ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i : i + 3], ' ')
                                    FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY ALL
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
),
sizes AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS a, string_split(phrase, ' ') AS words
    FROM (SELECT lang, unnest([array_to_string(words[i : i + width - 1], ' ')
                               FOR i IN range(1, len(words) - width + 2)]) AS phrase
          FROM pieces, range(1, 5) widths(width))
    GROUP BY lang, phrase HAVING count(*) >= 30
),
inside AS (
    SELECT lang, array_to_string(words[i : j], ' ') AS phrase, max(a) AS longer
    FROM frequent, range(1, 5) firsts(i), range(1, 5) lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
    GROUP BY ALL
),
scored AS (
    SELECT whole.lang, whole.phrase, whole.a, head.a AS l, tail.a AS r,
           (2000000::HUGEINT * whole.a // (head.a + tail.a))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) whole
    JOIN frequent head
      ON head.lang = whole.lang AND head.phrase = array_to_string(whole.words[: k], ' ')
    JOIN frequent tail
      ON tail.lang = whole.lang AND tail.phrase = array_to_string(whole.words[k + 1 :], ' ')
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang) LEFT JOIN inside USING (lang, phrase)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000
"""
