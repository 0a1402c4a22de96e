"""Reference implementations of the corpus queries in DuckDB SQL.

The statements read from a `documents` view. They are independent of the Spark code and are not
designed to scale; the tests use them to compute expected results.
"""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = f"""list_transform(
    {_WORDS}, lambda w: translate(w, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS r, doc_id, {_LOWER_WORDS} AS words FROM documents),
sets AS MATERIALIZED (
    SELECT r, doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 2, 1 + sign(len(words)))),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3]))) AS shingles
    FROM docs),
entries AS MATERIALIZED (SELECT r, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.r, b.r AS other
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.r <> b.r
    GROUP BY a.r, b.r, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached(r, doc_id) AS (
    SELECT r, doc_id FROM docs
    UNION
    SELECT links.other, reached.doc_id FROM reached JOIN links USING (r))
SELECT doc_id,
       len(shingles) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.r = sets.r) AS component_id,
       (SELECT count(*) FROM links WHERE links.r = sets.r) AS n_links
FROM sets
"""

REPEATED_PASSAGES = f"""
WITH
docs AS MATERIALIZED (SELECT row_number() OVER () AS r, doc_id, {_WORDS} AS words FROM documents),
tokens AS (
    SELECT r, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i, len(words) AS n
    FROM docs),
windows AS (
    SELECT *, CASE WHEN i + 49 <= n THEN md5(string_agg(word, ' ') OVER (
        PARTITION BY r ORDER BY i ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) END AS content
    FROM tokens),
judged AS (
    SELECT r, i, word, content IS NOT NULL
        AND coalesce(doc_id > min(doc_id) OVER (PARTITION BY content), false) AS is_repeat
    FROM windows),
covered AS (
    SELECT r, i, word, bool_or(is_repeat) OVER (
        PARTITION BY r ORDER BY i ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS is_removed
    FROM judged)
SELECT doc_id,
       count(word) AS n_words,
       count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT is_removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (r)
GROUP BY r, doc_id
"""

# The columns of `quality_verdicts` that do not depend on the sketches.
QUALITY_COUNTS = rf"""
WITH
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS r, doc_id, coalesce(text, '') AS body, {_WORDS} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
tokens AS (SELECT r, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs),
windows AS (
    SELECT r, i, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS content
    FROM tokens WINDOW w AS (PARTITION BY r ORDER BY i)),
repeats AS (
    SELECT r, i FROM windows WHERE content IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY r, content) > 1),
covered AS (
    SELECT r, count(DISTINCT place) AS n
    FROM (SELECT r, unnest([i, i + 1, i + 2]) AS place FROM repeats) GROUP BY r)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (r)
"""

# DuckDB has no crc32, so it is computed bit by bit from the standard polynomial.
_CRC32_OF_ID = """xor(4294967295, list_reduce(
    list_transform(range(8 * len(doc_id::VARCHAR)),
                   lambda i: (ascii((doc_id::VARCHAR)[i // 8 + 1]) >> (i % 8)) & 1),
    lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * 3988292384), 4294967295))"""

# The columns of `document_likelihoods` that do not depend on the network.
UNIGRAM_SCORES = f"""
WITH
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS r, doc_id, {_LOWER_WORDS} AS words,
           coalesce({_CRC32_OF_ID} % 7 = 2, false) AS held_out
    FROM documents),
tokens AS MATERIALIZED (SELECT r, doc_id, held_out, unnest(words || [' end']) AS token FROM docs),
counts AS MATERIALIZED (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out,
       count(*) AS n_tokens,
       count(c) AS n_known,
       (SELECT coalesce(sum(c), 0)::BIGINT FROM counts) AS train_tokens,
       fsum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c), 0) + count(*) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY r, doc_id, held_out
"""
