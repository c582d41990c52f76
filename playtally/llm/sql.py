"""Reference implementations of selected queries in plain DuckDB SQL, over the same input tables."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

EXACT_DUPLICATES = f"""
WITH texts AS (SELECT doc_id, coalesce({_LOWERED}, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""

REPEATED_SPANS = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS content
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT doc_id, word, place, size = 35 AND count(*) OVER (PARTITION BY content) > 1 AS repeated
    FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS} AS words FROM (SELECT doc_id, {_LOWERED} AS text FROM documents)
), places AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, unnest(range(total)) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= total
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

CLOSEST_DOCUMENTS = f"""
WITH terms AS (SELECT doc_id, unnest({_TERMS}) AS term FROM documents),
asked AS (SELECT item_id, unnest({_TERMS}) AS term FROM benchmark),
counts AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
norms AS (
    SELECT doc_id, 75 + 25 * count(*) * count(*) OVER () // sum(count(*)) OVER () AS norm
    FROM terms
    GROUP BY doc_id
), weights AS (
    SELECT term,
        floor(1000 * ln((2 * (SELECT count(*) FROM norms) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counts
    GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * norm)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
"""

# Expects a ``talks`` relation with one row per ``conv_id`` and a ``turns`` list column.
CONVERSATION_PREFIX_SUBQUERY = """
WITH members AS (
    SELECT conv_id, len(turns) AS total, unnest(range(total + 1)) AS depth, turns FROM talks
), nodes AS (
    SELECT turns[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        coalesce(string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = total), '') AS ends
    FROM members
    GROUP BY ALL
), linked AS (
    SELECT node.*, parent.conv_id AS parent_conv_id
    FROM nodes node LEFT JOIN nodes parent
        ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[:node.depth - 1]
), families AS (
    SELECT parent_conv_id AS conv_id, depth - 1 AS depth, count(*) AS children
    FROM linked
    GROUP BY ALL
), subtrees AS (
    SELECT prefix[:above] AS prefix, count(*) FILTER (children IS NULL) AS n_leaves,
        coalesce(sum((n_convs - 1) * length(prefix[-1].text)), 0)::BIGINT AS saved_tokens
    FROM (
        SELECT *, unnest(range(depth + 1)) AS above
        FROM nodes LEFT JOIN families USING (conv_id, depth)
    )
    GROUP BY 1
)
SELECT conv_id, depth, parent_conv_id, n_convs, coalesce(children, 0) AS n_children, n_leaves,
    saved_tokens, sha256(ends) AS ends_sha256
FROM linked LEFT JOIN families USING (conv_id, depth) JOIN subtrees USING (prefix)
"""

CONVERSATION_PREFIXES = f"""
WITH talks AS (
    SELECT conv_id, list(
        struct_pack(role := coalesce(role, ''), text := coalesce(text, ''))
        ORDER BY turn NULLS FIRST
    ) AS turns
    FROM conversations
    GROUP BY conv_id
)
FROM ({CONVERSATION_PREFIX_SUBQUERY})
"""
