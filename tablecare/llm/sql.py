"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

REPEATED_PASSAGES = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT document, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS wording
    FROM placed
    WINDOW ahead AS (PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
    SELECT document, place, word,
           coalesce(wording IS NOT NULL AND min(doc_id) OVER (PARTITION BY wording) < doc_id, false) AS repeats
    FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY document ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged),
totals AS (
    SELECT document, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM marked GROUP BY document)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN totals USING (document)
"""
