-- For every source of a language: how far its words differ from each other source's, and the words that set it apart.
WITH docs AS (
    SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), found AS (
    SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM found GROUP BY ALL HAVING count(DISTINCT id) >= 10
), languages AS (
    SELECT lang, count(*) AS terms, sum(n)::hugeint AS total FROM kept GROUP BY lang
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT g.lang, g.source, k.term, k.n AS lang_n, count(f.id) AS n
    FROM groups g JOIN kept k USING (lang) LEFT JOIN found f ON f.lang = g.lang AND f.source = g.source AND f.term = k.term
    GROUP BY ALL
), totals AS (
    SELECT lang, source, sum(n)::hugeint AS total FROM counts GROUP BY ALL
), shares AS (
    SELECT c.lang, c.source, c.term, c.n, 1 + 1000000000::hugeint * (c.n + 2) // (t.total + 2 * l.terms) AS p,
           1 + 1000000000::hugeint * (c.lang_n + 2) // (l.total + 2 * l.terms) AS q
    FROM counts c JOIN totals t USING (lang, source) JOIN languages l USING (lang)
), pairs AS (
    SELECT a.lang, a.source, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, value FROM pairs
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::bigint AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::int AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
