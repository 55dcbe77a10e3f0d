"""DuckDB reference queries for the parts of `queries` results that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _build_ngram_ctes(size: int, text_expr: str = "text") -> str:
    """Build the CTEs `texts` (word arrays), `placed` (word positions) and `windows` (n-grams)."""
    return f"""
texts AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format(text_expr)} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS gram FROM placed
    WINDOW ahead AS (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
    )
    QUALIFY count(*) OVER ahead = {size}
)"""


# The `compression_quality` columns that can be computed without a compressor.
WORD_STATISTICS = rf"""
WITH {_build_ngram_ctes(3)},
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeated, range(3) steps(step) GROUP BY ALL
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

REPEATED_SUBSTRINGS = f"""
WITH {_build_ngram_ctes(13)},
later AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY gram)),
removed AS (SELECT DISTINCT doc_id, place + step AS place FROM later, range(13) steps(step)),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE {_build_ngram_ctes(4, _LOWERCASE_SQL)},
shingles AS MATERIALIZED (
    SELECT doc_id, gram FROM windows
    UNION SELECT doc_id, array_to_string(words, ' ') FROM texts WHERE len(words) BETWEEN 1 AND 3
), sizes AS (
    SELECT doc_id, count(gram) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (gram) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array({_LOWERCASE_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), totals AS (
    SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM worded GROUP BY lang
), occurrences AS (
    SELECT lang, unnest([words[place:place + size - 1]
                         FOR place IN range(1, len(words) - size + 2)]) AS words
    FROM worded, range(1, 5) sizes(size)
), counted AS MATERIALIZED (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 30
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS cut FROM counted
), scored AS (
    SELECT c.lang, c.words, a, head.f AS l, tail.f AS r,
           CAST(2000000 * CAST(a AS HUGEINT) // (head.f + tail.f) AS BIGINT) AS score
    FROM cuts c
    JOIN counted head ON head.lang = c.lang AND head.words = c.words[:cut]
    JOIN counted tail ON tail.lang = c.lang AND tail.words = c.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
), extensions AS (
    SELECT lang, words[place:place + size - 1] AS words, max(f) AS f
    FROM counted, range(1, 4) places(place), range(2, 4) sizes(size)
    WHERE size < len(counted.words) AND place + size - 1 <= len(counted.words) GROUP BY ALL
), kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM scored LEFT JOIN extensions USING (lang, words) WHERE 100 * coalesce(f, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN totals USING (lang) QUALIFY rank <= 2000
"""

_TERMS_SQL = rf"unnest(regexp_extract_all({_LOWERCASE_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

RANKED_SEARCH = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, {_TERMS_SQL} AS term FROM documents) GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id
), corpus AS (
    SELECT count(*) AS n_docs, sum(n) AS n_terms FROM lengths
), weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM postings, corpus GROUP BY term, n_docs
), factors AS (
    SELECT doc_id, 75 + 25 * n * n_docs // n_terms AS m FROM lengths, corpus
), scores AS (
    SELECT item_id, doc_id,
           CAST(sum(w * (1000000000 * tf // (1000 * tf + 12 * m))) AS BIGINT) AS score
    FROM (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN factors USING (doc_id)
    GROUP BY ALL HAVING score > 0
)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INT) AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 20
"""
