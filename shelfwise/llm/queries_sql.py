"""DuckDB reference SQL for the corpus queries, covering either the full result or its method-independent columns."""

from shelfwise.llm.text import SPACED_WORD

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = "coalesce(text, '')"
_SPACED_WORDS = f"regexp_extract_all({_TEXT}, '{SPACED_WORD}')"
_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWER.format(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _numbered_words_ctes(words_expr: str) -> str:
    """Build the CTEs ``split`` (one row per document) and ``numbered`` (one row per word)."""
    return f"""
split AS (SELECT doc_id, {_TEXT} AS text, {words_expr} AS words FROM documents),
numbered AS (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
"""


def _word_windows_sql(length: int) -> str:
    return f"""
SELECT doc_id, place, {length} AS length, string_agg(word, ' ')
    OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING) AS passage
FROM numbered QUALIFY place + {length} <= n_words
"""


WORDS_LEFT_AFTER_DEDUP = f"""
WITH {_numbered_words_ctes(_SPACED_WORDS)},
later AS (FROM ({_word_windows_sql(13)}) QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + length)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM numbered ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_HITS = f"""
WITH {_numbered_words_ctes(_PLAIN_WORDS)},
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS length FROM benchmark),
tested AS (
    SELECT item_id::VARCHAR AS item,
        unnest([array_to_string(words[i + 1 : i + length], ' ') FOR i IN range(len(words) - length + 1)]) AS passage
    FROM items),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + length)) AS place
    FROM ({" UNION ALL ".join(_word_windows_sql(length) for length in range(1, 11))}) JOIN tested USING (passage))
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

LICENSE_PHRASES = f"""
WITH {_numbered_words_ctes(_PLAIN_WORDS)},
phrases (passage, label) AS (
    VALUES ('cc by', 'cc-by'), ('general public license', 'gpl'), ('all rights reserved', 'reserved')),
found AS (FROM ({_word_windows_sql(2)} UNION ALL {_word_windows_sql(3)}) JOIN phrases USING (passage))
SELECT doc_id, len(any_value(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""

REPETITION_METRICS = f"""
WITH {_numbered_words_ctes(_SPACED_WORDS)},
repeated AS (FROM ({_word_windows_sql(8)}) QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + length)) AS place FROM repeated) GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '{SPACED_WORD}')] AS lines
    FROM split)
SELECT doc_id, len(words) AS n_words, coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

LONGEST_SITE_RULES = f"""
WITH rules (site, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages),
addresses AS (SELECT page_id, {_LOWER.format("part.host")} AS host, part.path AS path FROM parts)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM addresses LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix) GROUP BY ALL
"""
