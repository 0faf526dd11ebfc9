WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)),
counts AS (
    SELECT lang, words[place:place + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(generate_series(1, least(5, len(words) - place + 1))) AS size
          FROM (SELECT *, unnest(generate_series(1, len(words))) AS place FROM pieces))
    GROUP BY 1, 2 HAVING f >= 100),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY 1),
candidates AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates own
    WHERE NOT EXISTS (
        SELECT 1 FROM candidates longer
        WHERE longer.lang = own.lang AND len(longer.words) > len(own.words) AND longer.a >= own.a
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))),
scored AS (
    SELECT cuts.lang, phrase, a, front.f AS l, back.f AS r, n,
        (1000::HUGEINT * a * n // (front.f::HUGEINT * back.f))::BIGINT AS score
    FROM cuts JOIN totals USING (lang)
    JOIN counts front ON front.lang = cuts.lang AND front.words = cuts.words[:k]
    JOIN counts back ON back.lang = cuts.lang AND back.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
