-- Every source against every kept term, without collapsing copies or skipping zero counts.
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, 1 + 1000000000 * (count(*) + 2)::HUGEINT // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM tokens GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, q, coalesce(n, 0) AS count,
           1 + 1000000000 * (count + 2)::HUGEINT // sum(count + 2) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM tokens GROUP BY ALL) USING (lang, source, term)
), distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
), listed AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares WHERE count > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM listed
QUALIFY part = 'pair' OR rank <= 10
