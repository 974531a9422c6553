"""Index-free DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALNUM_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _word_windows_sql(table: str, key: str, width: int) -> str:
    """Build a query for the sliding window (``run``) of up to ``width`` words at each position.

    Each row also has the start position (``place``) and the text's word count (``n_words``).
    """
    return f"""
SELECT {key}, place, n_words,
    list(word) OVER (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS run
FROM (
    SELECT {key}, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM {table})"""


REPEATED_PASSAGES = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WHITESPACE_WORD_PATTERN}) AS words FROM documents),
judged AS (
    SELECT doc_id, place, run[1] AS word,
        len(run) = 50
            AND doc_id > min(doc_id) OVER (PARTITION BY array_to_string(run, ' ')) AS is_repeat
    FROM ({_word_windows_sql("texts", "doc_id", 50)})),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (
        FROM judged
        QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_WHITESPACE_WORD_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
        FROM ({_word_windows_sql("texts", "doc_id", 5)}) WHERE len(run) = least(n_words, 5))),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY a, b, x.size, y.size
    HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))),
reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON other = a)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(other) AS component_id
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id)
GROUP BY doc_id"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_ALNUM_WORD_PATTERN}) AS words FROM documents),
padded AS (SELECT doc_id, ['', ''] || words AS words FROM texts),
items AS (
    SELECT row_number() OVER () AS item, item_id,
        regexp_extract_all({_LOWER_TEXT_SQL}, {_ALNUM_WORD_PATTERN}) AS words
    FROM benchmark),
phrases AS (
    SELECT item_id::VARCHAR AS item_id, run AS phrase
    FROM ({_word_windows_sql("items", "item, item_id", 13)}) WHERE len(run) = least(n_words, 13)),
matches AS (
    SELECT doc_id, item_id, place, len(phrase) AS length,
        range(place, least(place + length, n_words - 2)) AS covered,
        list_max([
            list_min([if(run[2 + n + shift] = word, abs(shift), 3) FOR shift IN range(-2, 3)])
            FOR word, n IN phrase]) AS distance
    FROM ({_word_windows_sql("padded", "doc_id", 17)})
    JOIN phrases ON run[3] = phrase[1] AND list_has_all(run, phrase)),
hits AS (
    SELECT *, if(distance = 0, item_id, NULL) AS exact_id, unnest(covered) AS word,
        min(distance) OVER (PARTITION BY doc_id, place, length) AS closest
    FROM matches WHERE distance <= 2)
SELECT doc_id, n_words, count(DISTINCT word) FILTER (distance = 0) AS n_hit,
    count(DISTINCT exact_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT exact_id, ',' ORDER BY exact_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated, count(DISTINCT word) AS n_near,
    count(DISTINCT item_id) AS n_near_items, max(closest)::INT AS max_distance
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 50 = 0)
QUALIFY rank <= 5"""

INFILLED_DOCUMENTS = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
        [('0x' || substr(sha256('7:' || doc_id), 1 + 8 * i, 8))::BIGINT FOR i IN range(4)] AS draws
    FROM documents),
parts AS (
    SELECT doc_id, whole, n, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
        coalesce(array_to_string(lines[1:cuts[1]], ''), '') AS head,
        coalesce(array_to_string(lines[cuts[1] + 1:cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(lines[cuts[2] + 1:], ''), '') AS tail,
        CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
            WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(head)) AS prefix_chars,
    if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts"""

# Builds the prefix trie from a "dialogues" table: conv_id and turns, a list of (role, text).
CONVERSATION_TRIE = """
WITH members AS (
    SELECT conv_id, depth, turns[1:depth] AS path, depth = len(turns) AS is_whole
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM dialogues)),
nodes AS (
    SELECT path, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        string_agg(conv_id::VARCHAR, ',' ORDER BY conv_id) FILTER (is_whole) AS ends
    FROM members GROUP BY path, depth),
edges AS (
    SELECT child.path, parent.path AS parent_path, parent.conv_id AS parent_conv_id
    FROM nodes child JOIN nodes parent
        ON child.depth > 0 AND parent.path = child.path[1:child.depth - 1]),
fanouts AS (SELECT parent_path AS path, count(*) AS n_children FROM edges GROUP BY parent_path),
subtrees AS (
    SELECT below[1:top] AS path, count(*) FILTER (n_children IS NULL) AS n_leaves,
        coalesce(sum((n_convs - 1) * length(below[-1].text)), 0)::BIGINT AS saved_tokens
    FROM (
        SELECT path AS below, n_convs, n_children, unnest(range(depth + 1)) AS top
        FROM nodes LEFT JOIN fanouts USING (path))
    GROUP BY ALL)
SELECT conv_id, depth, parent_conv_id, n_convs, coalesce(n_children, 0) AS n_children, n_leaves,
    saved_tokens, sha256(coalesce(ends, '')) AS ends_sha256
FROM nodes JOIN subtrees USING (path) LEFT JOIN edges USING (path) LEFT JOIN fanouts USING (path)"""

CONVERSATIONS = """
SELECT conv_id, list(said ORDER BY turn NULLS FIRST, said) AS turns
FROM (SELECT *, {role: coalesce(role, ''), text: coalesce(text, '')} AS said FROM conversations)
GROUP BY conv_id"""

CONVERSATION_PREFIXES = (
    f"WITH dialogues AS ({CONVERSATIONS}) FROM ({CONVERSATION_TRIE})"
)

REPEATED_BYTES = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(hex(encode(coalesce(text, ''))), '..') AS words
    FROM documents),
judged AS (
    SELECT doc_id, place, run[1] AS byte,
        len(run) = 50
            AND doc_id > min(doc_id) OVER (PARTITION BY array_to_string(run, '')) AS is_repeat
    FROM ({_word_windows_sql("texts", "doc_id", 50)})),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (along ROWS 49 PRECEDING) AS is_removed,
        bool_or(is_repeat) OVER (along ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM judged WINDOW along AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), '')))
        AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id"""

# Assumes that no page has opt-out meta tags and that there is no stored block list.
PAGE_VERDICTS = f"""
WITH rules (verdict, domain, opening) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS text,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, {_LOWER_TEXT_SQL} AS host,
        regexp_matches(host, '(^|[.-])(ads|adult|bets|casino|pills|spam)($|[.-])') AS listed
    FROM pages)
SELECT page_id, host, path, domain || opening AS rule,
    coalesce(rules.verdict, if(listed, 'block', 'allow')) AS verdict, listed
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, opening)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def _base_spans_sql(rules: dict[str, tuple[str, str]]) -> str:
    """Build a query for each document's match counts by kind and a checksum of its spans.

    ``rules`` maps each kind to a regex and a SQL predicate that the matched ``value`` must satisfy.
    """
    subqueries = [
        f"""
        SELECT doc_id, '{kind}' AS kind, {rule_index} AS number, value,
            regexp_extract_all(value, '[0-9]') AS digits,
            sum(length(gap || value)) OVER (PARTITION BY doc_id ORDER BY place) AS stop
        FROM (
            SELECT doc_id, unnest(regexp_extract_all(text, $${regex}$$)) AS value,
                unnest(gaps) AS gap, unnest(range(len(gaps))) AS place
            FROM (SELECT *, regexp_split_to_array(text, $${regex}$$) AS gaps FROM documents))
        WHERE value IS NOT NULL QUALIFY {predicate}"""
        for rule_index, (kind, (regex, predicate)) in enumerate(rules.items())
    ]
    count_exprs = ", ".join(
        f"count(*) FILTER (kind = '{kind}') AS n_{kind}" for kind in rules
    )
    return f"""
SELECT doc_id, {count_exprs},
    sha256(coalesce(string_agg(kind || ':' || (stop - length(value)) || ':' || stop, ','
        ORDER BY stop - length(value), number), '')) AS base_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN ({" UNION ALL ".join(subqueries)}) USING (doc_id)
GROUP BY doc_id"""


_LUHN_CHECK_SQL = """list_sum([if(n % 2 = 1, d, translate(d, '0123456789', '0246813579'))::INT
    FOR d, n IN list_reverse(digits)]) % 10 = 0"""

PERSONAL_DATA_SEEDS = _base_spans_sql(
    {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "true"),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            "list_max(string_split(value, '.')::DOUBLE[]) <= 255",
        ),
        "card": (
            "[0-9]([ -]?[0-9])+",
            f"len(digits) BETWEEN 14 AND 19 AND {_LUHN_CHECK_SQL}",
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "len(digits) BETWEEN 10 AND 15"),
    }
)

BASE_SECRETS = _base_spans_sql(
    {
        "assign": (
            r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
            """regexp_matches(value, '^[^:=]*[:=] *["'']?[A-Za-z0-9+/_.=-]{8}')""",
        ),
        "access": ("AKIA[A-Z0-9]+", "length(value) >= 16"),
        "hex": ("[0-9a-f]+", "length(value) >= 32"),
    }
)
