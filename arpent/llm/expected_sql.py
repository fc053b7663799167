"""DuckDB reference SQL for the corpus queries, covering their full output or just their counts."""

_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS_TEMPLATE = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_STRIPPED_LINE = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
_LINES = """
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
"""

COMMON_LINE_REMOVAL = f"""
WITH keyed AS (SELECT *, {_LOWER_TEMPLATE.format(_STRIPPED_LINE)} AS key FROM ({_LINES})),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3
              AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

# Also requires a ``folds`` table of (doc_id, held_out), because DuckDB has no CRC-32 function.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append({_WORDS_TEMPLATE.format(_LOWER_TEMPLATE.format("text"))}, '')) AS token
    FROM documents JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""

QUALITY_MEASURES = rf"""
WITH split AS (SELECT doc_id, text, {_WORDS_TEMPLATE.format("text")} AS words FROM documents),
windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS covered_words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY doc_id
),
doubled AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS doubled_lines
    FROM ({_LINES}) WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       coalesce(doubled_lines, 0) AS n_dup_lines, coalesce(covered_words, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN doubled USING (doc_id)
"""

VERBATIM_LEAKS = """
SELECT doc_id, item_id
FROM documents JOIN benchmark ON contains(lower(documents.text), lower(benchmark.text))
"""

CHATS_IN_TURN_ORDER = r"""
SELECT conv_id, string_agg(format(e'<|{}|>\n{}<|end|>\n', role, text), '' ORDER BY turn) AS chat
FROM conversations GROUP BY conv_id
"""
