-- Sources of each language compared by the shares of their terms; shares are whole billionths.
WITH words AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        unnest(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
    FROM documents
), kept AS (
    SELECT lang, term FROM words GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 30
), counts AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL
), sources AS (
    SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents
), grid AS (
    SELECT lang, source, term, coalesce(n, 0) AS n,
        coalesce(sum(n) OVER (PARTITION BY lang, source), 0) AS n_source,
        count(*) OVER (PARTITION BY lang, source) AS n_terms,
        sum(n) OVER (PARTITION BY lang, term) AS n_lang_term,
        sum(n) OVER (PARTITION BY lang) AS n_lang
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, n,
        1 + (1000000000 * (n + 5)::HUGEINT) // (n_source + 5 * n_terms)::HUGEINT AS p,
        1 + (1000000000 * (n_lang_term + 5)::HUGEINT) // (n_lang + 5 * n_terms)::HUGEINT AS q
    FROM grid
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(p.p - o.p)), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares p ON p.lang = a.lang AND p.source = a.source
    LEFT JOIN shares o ON o.lang = b.lang AND o.source = b.source AND o.term = p.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 50
