"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each constant is a query over the tables registered as views under their own
names, and returns the same columns as the job of the same name. Mining is
written level by level (each level joins the previous level's frequent sets
to the basket items and keeps the frequent ones), up to ``LEVELS`` items.
"""

from __future__ import annotations

# Deepest itemset the reference SQL enumerates; the tables hold far shorter patterns.
LEVELS = 10


def levelwise_sql(tx_sql: str, items_sql: str, *, fraction: float | None = None,
                  min_count: int | None = None, floor_count: int = 1, min_len: int = 2,
                  max_len: int = LEVELS) -> str:
    """Frequent itemsets ``(k, items, support, len)`` per key ``k``.

    ``tx_sql`` yields every transaction as ``(k, tid)``; ``items_sql`` yields
    ``(k, tid, item)`` rows, distinct and non-null.
    """
    if min_count is not None:
        m = f"{int(min_count)}::BIGINT"
    else:
        m = f"greatest({int(floor_count)}, floor(count(*) * {float(fraction)!r}::DOUBLE))::BIGINT"
    same_k = "{a}.k IS NOT DISTINCT FROM {b}.k"
    parts = [
        f"tx AS ({tx_sql})",
        f"bi AS ({items_sql})",
        f"thr AS (SELECT k, {m} AS m FROM tx GROUP BY k)",
        "f1 AS (SELECT bi.k, bi.item, count(*) AS support FROM bi GROUP BY bi.k, bi.item)",
        "f1f AS (SELECT f1.* FROM f1 JOIN thr ON " + same_k.format(a="f1", b="thr")
        + " WHERE f1.support >= thr.m)",
        "b AS (SELECT bi.* FROM bi JOIN f1f ON " + same_k.format(a="bi", b="f1f")
        + " AND bi.item = f1f.item)",
        "o1 AS (SELECT k, tid, [item] AS items, item AS last FROM b)",
    ]
    outs = []
    if min_len <= 1:
        outs.append("SELECT k, [item] AS items, support, 1 AS len FROM f1f")
    for lvl in range(2, max_len + 1):
        prev = lvl - 1
        parts.append(
            f"c{lvl} AS (SELECT o.k, o.tid, list_append(o.items, b.item) AS items, b.item AS last "
            f"FROM o{prev} o JOIN b ON o.tid = b.tid AND " + same_k.format(a="o", b="b")
            + " AND b.item > o.last)"
        )
        parts.append(
            f"f{lvl} AS (SELECT c.k, c.items, count(*) AS support FROM c{lvl} c "
            f"JOIN thr ON " + same_k.format(a="c", b="thr")
            + f" GROUP BY c.k, c.items, thr.m HAVING count(*) >= thr.m)"
        )
        parts.append(
            f"o{lvl} AS (SELECT c{lvl}.* FROM c{lvl} SEMI JOIN f{lvl} ON "
            + same_k.format(a=f"c{lvl}", b=f"f{lvl}") + f" AND c{lvl}.items = f{lvl}.items)"
        )
        if lvl >= min_len:
            outs.append(f"SELECT k, items, support, {lvl} AS len FROM f{lvl}")
    return "WITH " + ",\n".join(parts) + "\n" + "\nUNION ALL\n".join(outs)


def pattern_of(col: str, sep: str = " ") -> str:
    """Items cast to text, sorted by code point, joined by ``sep``."""
    return f"array_to_string(list_sort(list_transform({col}, lambda x: x::VARCHAR)), '{sep}')"


TOKENS = "list_filter(string_split(value, ' '), lambda x: x <> '')"
GOOD_TOKEN = "(regexp_full_match({t}, '[0-9]+') AND TRY_CAST({t} AS BIGINT) IS NOT NULL)"

# Text lines: one transaction per row, distinct non-empty tokens as items.
TEXT_TX = "SELECT 0 AS k, row_number() OVER () AS tid FROM txn_lines"
TEXT_ITEMS = (
    "SELECT DISTINCT 0 AS k, rid AS tid, unnest(" + TOKENS + ") AS item "
    "FROM (SELECT row_number() OVER () AS rid, value FROM txn_lines)"
)

# Receipts: every distinct txn_id is a transaction; sold items are its basket.
RECEIPT_TX = "SELECT 0 AS k, txn_id AS tid FROM receipt_items GROUP BY txn_id"
RECEIPT_ITEMS = (
    "SELECT DISTINCT 0 AS k, txn_id AS tid, item_id AS item FROM receipt_items "
    "WHERE qty > 0 AND item_id IS NOT NULL"
)


def _text_patterns(fraction: float = 0.01, min_len: int = 2) -> str:
    return levelwise_sql(TEXT_TX, TEXT_ITEMS, fraction=fraction, min_len=min_len)


TEXT_RANKS = """
WITH t AS (SELECT row_number() OVER () AS rid, value FROM txn_lines),
n AS (SELECT count(*) AS n FROM t),
s AS (SELECT item, count(*) AS support FROM (SELECT DISTINCT rid, unnest({tokens}) AS item FROM t) GROUP BY item),
f AS (SELECT s.* FROM s, n WHERE s.support >= greatest(1, floor(n.n * 0.01::DOUBLE)))
SELECT item, support, (row_number() OVER (ORDER BY support DESC, item) - 1)::BIGINT AS rank FROM f
""".format(tokens=TOKENS)

ITEM_COUNTS_SQL = f"""
SELECT item, count(*)::BIGINT AS support
FROM (SELECT DISTINCT rid, unnest({TOKENS}) AS item FROM (SELECT row_number() OVER () AS rid, value FROM txn_lines))
GROUP BY item
"""

ITEM_OCCURRENCE_COUNTS_SQL = f"""
SELECT item, count(*)::BIGINT AS occurrences, count(DISTINCT rid)::BIGINT AS support
FROM (SELECT rid, unnest({TOKENS}) AS item FROM (SELECT row_number() OVER () AS rid, value FROM txn_lines))
GROUP BY item
"""

FREQUENT_ITEMS_SQL = f"SELECT item, support FROM ({TEXT_RANKS})"

RANK_ITEMS_SQL = TEXT_RANKS

FREQUENT_ITEMS_BY_OCCURRENCE_SQL = f"""
SELECT item, occurrences FROM ({ITEM_OCCURRENCE_COUNTS_SQL})
WHERE occurrences >= (SELECT greatest(1, floor(count(*) * 0.01::DOUBLE)) FROM txn_lines)
"""

ITEMSETS_EXTENDING_SET_SQL = f"""
WITH p AS (SELECT items, {pattern_of('items')} AS pattern, support FROM ({_text_patterns()})),
given AS (SELECT items FROM p WHERE len(items) = 2 ORDER BY support DESC, pattern LIMIT 1)
SELECT pattern, support::BIGINT AS support FROM p, given WHERE len(p.items) > 2 AND list_has_all(p.items, given.items)
"""

ASSIGN_ITEM_GROUPS_SQL = f"""
WITH r AS ({TEXT_RANKS}), w AS (SELECT greatest(1, ceil(count(*) / 16.0))::BIGINT AS width FROM r)
SELECT item, rank, (rank // width)::BIGINT AS group_id, width FROM r, w
"""

TOKENIZE_LINES_SQL = f"SELECT file_name, line_no, {TOKENS} AS items FROM txn_lines"

TOKENIZE_LINES_KEEP_EMPTY_SQL = """
SELECT file_name, line_no,
  CASE WHEN value = '' THEN ['']
       WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
       ELSE string_split(rtrim(value, ' '), ' ') END AS items
FROM txn_lines
"""

EXPLODE_ITEMS_SQL = f"""
SELECT file_name, line_no, (generate_subscripts(t, 1) - 1)::INTEGER AS pos, unnest(t) AS item
FROM (SELECT file_name, line_no, {TOKENS} AS t FROM txn_lines)
"""

PARSE_ITEM_IDS_SQL = f"""
SELECT file_name, line_no,
  list_transform(list_filter(t, lambda x: {GOOD_TOKEN.format(t='x')}), lambda x: x::BIGINT) AS ids,
  (len(t) - len(list_filter(t, lambda x: {GOOD_TOKEN.format(t='x')})))::INTEGER AS n_dropped
FROM (SELECT file_name, line_no, {TOKENS} AS t FROM txn_lines)
"""

QUARANTINE_BAD_LINES_SQL = f"""
SELECT file_name, line_no, value, bad_tokens FROM (
  SELECT file_name, line_no, value,
    list_filter({TOKENS}, lambda x: NOT {GOOD_TOKEN.format(t='x')}) AS bad_tokens FROM txn_lines)
WHERE len(bad_tokens) > 0
"""

ENCODE_BASKETS_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, file_name, line_no, value FROM txn_lines),
r AS ({TEXT_RANKS}),
e AS (SELECT DISTINCT rid, unnest({TOKENS}) AS item FROM t),
j AS (SELECT e.rid, list(r.rank ORDER BY r.rank) AS ranks, list(r.item ORDER BY r.rank) AS items
      FROM e JOIN r USING (item) GROUP BY e.rid)
SELECT t.file_name, t.line_no, coalesce(j.ranks, []::BIGINT[]) AS ranks,
       coalesce(j.items, []::VARCHAR[]) AS items
FROM t LEFT JOIN j USING (rid)
"""

DECODE_BASKETS_SQL = f"SELECT file_name, line_no, items FROM ({ENCODE_BASKETS_SQL})"

PROJECT_GROUP_SHARDS_SQL = f"""
WITH enc AS ({ENCODE_BASKETS_SQL}),
w AS (SELECT greatest(1, ceil(count(*) / 16.0))::BIGINT AS width FROM ({TEXT_RANKS})),
p AS (SELECT file_name, line_no, items, ranks, generate_subscripts(ranks, 1) AS i FROM enc)
SELECT (ranks[i] // width)::BIGINT AS group_id, file_name, line_no, items[1:i] AS items
FROM p, w
WHERE i = len(ranks) OR ranks[i] // width <> ranks[i + 1] // width
"""

PREFIX_COUNTS_SQL = f"""
WITH enc AS ({ENCODE_BASKETS_SQL})
SELECT items[1:i] AS prefix, count(*)::BIGINT AS support
FROM (SELECT items, generate_subscripts(items, 1) AS i FROM enc)
GROUP BY items[1:i]
"""

CONDITIONAL_BASKETS_SQL = f"""
WITH enc AS ({ENCODE_BASKETS_SQL}), r AS ({TEXT_RANKS}),
chosen AS (SELECT item FROM r WHERE rank = 5)
SELECT enc.items[1:list_position(enc.items, chosen.item) - 1] AS items, count(*)::BIGINT AS weight
FROM enc, chosen WHERE list_contains(enc.items, chosen.item)
GROUP BY 1
"""

MINE_TEXT_TRANSACTIONS_SQL = f"""
SELECT {pattern_of('items')} AS pattern, support::BIGINT AS support FROM ({_text_patterns()})
"""

COUNT_PATTERNS_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM txn_lines)
SELECT n.n::BIGINT AS n_transactions, greatest(1, floor(n.n * 0.01::DOUBLE))::BIGINT AS min_count,
       (SELECT count(*) FROM ({_text_patterns()}))::BIGINT AS n_patterns
FROM n
"""

WRITE_PATTERNS_PLAIN_SQL = f"SELECT pattern || ' ' || support::VARCHAR AS line FROM ({MINE_TEXT_TRANSACTIONS_SQL})"

WRITE_PATTERNS_TUPLE_SQL = (
    f"SELECT '(' || pattern || ',' || support::VARCHAR || ')' AS line FROM ({MINE_TEXT_TRANSACTIONS_SQL})"
)

MINE_WITH_SINGLE_ITEMS_SQL = f"""
SELECT {pattern_of('items')} AS pattern, support::BIGINT AS support, len::INTEGER AS length
FROM ({_text_patterns(min_len=1)})
"""

PATTERN_COUNTS_BY_LENGTH_SQL = f"""
SELECT len::INTEGER AS length, count(*)::BIGINT AS n_patterns, max(support)::BIGINT AS max_support
FROM ({_text_patterns()}) GROUP BY len
"""

SUPPORT_SWEEP_SQL = f"""
WITH p AS ({_text_patterns()}), n AS (SELECT count(*) AS n FROM txn_lines),
fr AS (SELECT unnest([0.1, 0.05, 0.02, 0.01]) AS fraction),
th AS (SELECT fraction, greatest(1, floor(n.n * fraction::DOUBLE))::BIGINT AS min_count FROM fr, n)
SELECT th.fraction::DOUBLE AS fraction, th.min_count,
       count(p.support)::BIGINT AS n_patterns, coalesce(max(p.len), 0)::INTEGER AS longest
FROM th LEFT JOIN p ON p.support >= th.min_count
GROUP BY th.fraction, th.min_count
"""

SUPPORT_THRESHOLD_SQL = """
WITH n AS (SELECT count(*) AS n FROM txn_lines),
fr AS (SELECT unnest([0.0, 0.0005, 0.002, 0.29, 1.5]) AS fraction)
SELECT fraction::DOUBLE AS fraction, n.n::BIGINT AS n_transactions,
       greatest(1, floor(n.n * fraction::DOUBLE))::BIGINT AS min_count
FROM fr, n
"""

MAXIMAL_ITEMSETS_SQL = f"""
WITH p AS ({_text_patterns(min_len=1)})
SELECT {pattern_of('a.items')} AS pattern, a.support::BIGINT AS support, a.len::INTEGER AS length
FROM p a
WHERE a.len >= 2 AND NOT EXISTS (
  SELECT 1 FROM p b WHERE b.len = a.len + 1 AND list_has_all(b.items, a.items))
"""

CLOSED_ITEMSETS_SQL = f"""
WITH p AS ({_text_patterns(min_len=1)})
SELECT {pattern_of('a.items')} AS pattern, a.support::BIGINT AS support, a.len::INTEGER AS length
FROM p a
WHERE a.len >= 2 AND NOT EXISTS (
  SELECT 1 FROM p b WHERE b.len = a.len + 1 AND b.support = a.support AND list_has_all(b.items, a.items))
"""

BASKET_SIZE_HISTOGRAM_SQL = f"""
SELECT size::INTEGER AS size, count(*)::BIGINT AS n_transactions,
       count(*) / sum(count(*)) OVER () AS share
FROM (SELECT len(list_distinct({TOKENS})) AS size FROM txn_lines)
GROUP BY size
"""

VALIDATE_TRANSACTION_FILES_SQL = f"""
WITH c AS (SELECT file_name, line_no, count(*) AS n FROM txn_lines GROUP BY file_name, line_no),
d AS (SELECT DISTINCT file_name, line_no, value FROM txn_lines),
t AS (SELECT file_name, line_no, {TOKENS} AS tok FROM d)
SELECT t.file_name,
  (SELECT max(n) FROM c WHERE c.file_name = t.file_name)::INTEGER AS copies,
  count(DISTINCT line_no)::BIGINT AS n_lines,
  count(*) FILTER (WHERE len(tok) = 0)::BIGINT AS blank_lines,
  count(*) FILTER (WHERE len(list_filter(tok, lambda x: NOT {GOOD_TOKEN.format(t='x')})) > 0)::BIGINT AS bad_lines,
  count(*) FILTER (WHERE len(tok) <> len(list_distinct(tok)))::BIGINT AS repeat_lines,
  max(len(tok))::INTEGER AS max_tokens
FROM t GROUP BY t.file_name
"""

ITEMSETS_CONTAINING_ITEM_SQL = f"""
WITH chosen AS (SELECT min(item_id)::VARCHAR AS item FROM products WHERE item_name = 'Reusable Carrier Bag'),
p AS ({_text_patterns()})
SELECT {pattern_of('items')} AS pattern, support::BIGINT AS support
FROM p, chosen WHERE list_contains(p.items, chosen.item)
"""

# Shards: each line's rank-ordered prefix per touched group, mined per group at the global count.
_SHARD_ROWS = f"""
SELECT group_id AS k, row_number() OVER () AS tid, items FROM ({PROJECT_GROUP_SHARDS_SQL})
"""
MINE_GROUP_SHARDS_SQL = f"""
WITH s AS ({_SHARD_ROWS}), n AS (SELECT count(*) AS n FROM txn_lines)
SELECT k::BIGINT AS group_id, {pattern_of('items')} AS pattern, support::BIGINT AS support
FROM ({levelwise_sql('SELECT k, tid FROM s', 'SELECT DISTINCT k, tid, unnest(items) AS item FROM s', min_count=1)})
JOIN n ON true
WHERE support >= greatest(1, floor(n.n * 0.01::DOUBLE))
"""

MERGE_SHARD_PATTERNS_SQL = f"""
SELECT pattern, max(support)::BIGINT AS support FROM ({MINE_GROUP_SHARDS_SQL}) GROUP BY pattern
"""

MINE_VIA_GROUP_SHARDS_SQL = MINE_TEXT_TRANSACTIONS_SQL

MINE_INTEGER_TEXT_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, {TOKENS} AS tok FROM txn_lines),
good AS (SELECT rid, tok FROM t WHERE len(list_filter(tok, lambda x: NOT {GOOD_TOKEN.format(t='x')})) = 0)
SELECT {pattern_of('items')} AS pattern, support::BIGINT AS support FROM ({levelwise_sql(
    'SELECT 0 AS k, rid AS tid FROM good',
    'SELECT DISTINCT 0 AS k, rid AS tid, unnest(list_transform(tok, lambda x: x::BIGINT)) AS item FROM good',
    fraction=0.01)})
"""

# --- order tables -------------------------------------------------------------

_ORDER_TX = "SELECT 0 AS k, l_orderkey AS tid FROM lineitem GROUP BY l_orderkey"

BRAND_PAIRS_FROM_ORDERS_SQL = f"""
SELECT {pattern_of('items')} AS pattern, support::BIGINT AS support FROM ({levelwise_sql(
    _ORDER_TX,
    'SELECT DISTINCT 0 AS k, l_orderkey AS tid, p_brand AS item FROM lineitem JOIN part ON l_partkey = p_partkey WHERE p_brand IS NOT NULL',
    fraction=0.002)})
"""

BRAND_BASKETS_BY_PRIORITY_SQL = f"""
WITH pri AS (SELECT l_orderkey, min(o_orderpriority) AS k FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey GROUP BY l_orderkey)
SELECT k AS o_orderpriority, {pattern_of('items')} AS pattern, support::BIGINT AS support FROM ({levelwise_sql(
    'SELECT k, l_orderkey AS tid FROM pri',
    'SELECT DISTINCT pri.k, l.l_orderkey AS tid, p_brand AS item FROM lineitem l JOIN part ON l.l_partkey = p_partkey JOIN pri ON pri.l_orderkey = l.l_orderkey WHERE p_brand IS NOT NULL',
    fraction=0.002)})
"""

SUPPLIER_PAIRS_FROM_ORDERS_SQL = f"""
SELECT {pattern_of('items')} AS pattern, support::BIGINT AS support FROM ({levelwise_sql(
    _ORDER_TX,
    'SELECT DISTINCT 0 AS k, l_orderkey AS tid, l_suppkey::VARCHAR AS item FROM lineitem WHERE l_suppkey IS NOT NULL',
    fraction=0.002)})
"""

PART_PAIRS_FROM_ORDERS_SQL = f"""
SELECT {pattern_of('items')} AS pattern, support::BIGINT AS support FROM ({levelwise_sql(
    _ORDER_TX,
    'SELECT DISTINCT 0 AS k, l_orderkey AS tid, l_partkey::VARCHAR AS item FROM lineitem WHERE l_partkey IS NOT NULL',
    min_count=2)})
"""

EVENT_TYPE_SETS_BY_USER_DAY_SQL = f"""
WITH e AS (SELECT user_id, ts::DATE AS day, event_type FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
b AS (SELECT DENSE_RANK() OVER (ORDER BY user_id, day) AS tid, event_type FROM e)
SELECT {pattern_of('items')} AS pattern, support::BIGINT AS support FROM ({levelwise_sql(
    'SELECT DISTINCT 0 AS k, tid FROM b', 'SELECT DISTINCT 0 AS k, tid, event_type AS item FROM b',
    fraction=0.01)})
"""

# --- receipts -------------------------------------------------------------------

MINE_RECEIPT_BASKETS_SQL = f"""
SELECT {pattern_of('items')} AS pattern, support::BIGINT AS support, len::INTEGER AS n_items
FROM ({levelwise_sql(RECEIPT_TX, RECEIPT_ITEMS, fraction=0.01)})
"""

_STORE_TX = "SELECT min(store_id) AS k, txn_id AS tid FROM receipt_items GROUP BY txn_id"
_STORE_ITEMS = (
    "SELECT DISTINCT s.k, r.txn_id AS tid, r.item_id AS item FROM receipt_items r "
    "JOIN (" + _STORE_TX + ") s ON s.tid = r.txn_id WHERE r.qty > 0 AND r.item_id IS NOT NULL"
)
MINE_BY_STORE_SQL = f"""
WITH thr AS (SELECT k, greatest(5, floor(count(*) * 0.01::DOUBLE))::BIGINT AS m FROM ({_STORE_TX}) GROUP BY k)
SELECT p.k AS store_id, {pattern_of('p.items')} AS pattern, p.support::BIGINT AS support, thr.m AS min_count
FROM ({levelwise_sql(_STORE_TX, _STORE_ITEMS, fraction=0.01, floor_count=5)}) p JOIN thr ON p.k = thr.k
"""

_MONTH_TX = "SELECT strftime(min(scanned_at), '%Y-%m') AS k, txn_id AS tid FROM receipt_items GROUP BY txn_id"
_MONTH_ITEMS = (
    "SELECT DISTINCT s.k, r.txn_id AS tid, r.item_id AS item FROM receipt_items r "
    "JOIN (" + _MONTH_TX + ") s ON s.tid = r.txn_id WHERE r.qty > 0 AND r.item_id IS NOT NULL"
)
MINE_BY_MONTH_SQL = f"""
SELECT k AS month, {pattern_of('items')} AS pattern, support::BIGINT AS support
FROM ({levelwise_sql(_MONTH_TX, _MONTH_ITEMS, fraction=0.01, floor_count=5)})
"""

LEVELWISE_ITEMSETS_BY_KEY_SQL = f"""
SELECT k AS month, {pattern_of('items')} AS pattern, support::BIGINT AS support, len::INTEGER AS length
FROM ({levelwise_sql(_MONTH_TX, _MONTH_ITEMS, fraction=0.01, floor_count=5)})
"""

CATEGORY_ITEMSETS_SQL = f"""
SELECT {pattern_of('items', ' | ')} AS pattern, support::BIGINT AS support, len::INTEGER AS length
FROM ({levelwise_sql(RECEIPT_TX,
    'SELECT DISTINCT 0 AS k, r.txn_id AS tid, p.category AS item FROM receipt_items r JOIN products p ON r.item_id = p.item_id WHERE r.qty > 0 AND p.category IS NOT NULL',
    fraction=0.01)})
"""

_REGION_TX = (
    "SELECT st.region AS k, s.tid FROM (SELECT min(store_id) AS store_id, txn_id AS tid FROM receipt_items "
    "GROUP BY txn_id) s LEFT JOIN stores st ON st.store_id = s.store_id"
)
DEPARTMENT_ITEMSETS_BY_REGION_SQL = f"""
SELECT k AS region, list_sort(items) AS departments, support::BIGINT AS support
FROM ({levelwise_sql(_REGION_TX,
    'SELECT DISTINCT x.k, r.txn_id AS tid, p.department AS item FROM receipt_items r JOIN products p ON r.item_id = p.item_id JOIN (' + _REGION_TX + ') x ON x.tid = r.txn_id WHERE r.qty > 0 AND p.department IS NOT NULL',
    fraction=0.01)})
"""

LABEL_PATTERNS_WITH_NAMES_SQL = f"""
WITH p AS (SELECT list_sort(items) AS item_ids, support FROM ({levelwise_sql(RECEIPT_TX, RECEIPT_ITEMS, fraction=0.01)})),
e AS (SELECT item_ids, support, unnest(item_ids) AS item_id, generate_subscripts(item_ids, 1) AS i FROM p)
SELECT e.item_ids, list(pr.item_name ORDER BY e.i) AS names,
       list_sort(list_distinct(list(pr.category) FILTER (WHERE pr.category IS NOT NULL))) AS categories,
       e.support::BIGINT AS support
FROM e LEFT JOIN products pr ON pr.item_id = e.item_id
GROUP BY e.item_ids, e.support
"""

TOP_K_PATTERNS_SQL = f"""
SELECT row_number() OVER (ORDER BY support DESC, n_items DESC, pattern)::INTEGER AS rank, pattern, support, n_items
FROM ({MINE_RECEIPT_BASKETS_SQL})
ORDER BY rank LIMIT 100
"""

TOP_PAIRS_PER_STORE_SQL = """
WITH s AS (SELECT txn_id, min(store_id) AS store_id FROM receipt_items GROUP BY txn_id),
i AS (SELECT DISTINCT txn_id, item_id FROM receipt_items WHERE qty > 0 AND item_id IS NOT NULL),
pairs AS (SELECT s.store_id, a.item_id AS a, b.item_id AS b, count(*) AS support
          FROM i a JOIN i b ON a.txn_id = b.txn_id AND a.item_id < b.item_id JOIN s ON s.txn_id = a.txn_id
          GROUP BY s.store_id, a.item_id, b.item_id),
named AS (SELECT store_id, array_to_string(list_sort([a::VARCHAR, b::VARCHAR]), ' ') AS pattern, support FROM pairs),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY support DESC, pattern) AS rank FROM named)
SELECT store_id, rank::INTEGER AS rank, pattern, support::BIGINT AS support FROM ranked WHERE rank <= 10
"""

ASSOCIATION_RULES_SQL = f"""
WITH p AS (SELECT list_sort(items) AS items, support FROM ({levelwise_sql(RECEIPT_TX, RECEIPT_ITEMS, fraction=0.01, min_len=1)})),
n AS (SELECT count(*) AS n FROM ({RECEIPT_TX})),
r AS (SELECT items, support, unnest(items) AS c FROM p WHERE len(items) >= 2),
ra AS (SELECT list_filter(items, lambda x: x <> c) AS a, c, support FROM r)
SELECT {pattern_of('ra.a')} AS antecedent, ra.c::VARCHAR AS consequent, ra.support::BIGINT AS support,
       ra.support / pa.support AS confidence, ra.support / pa.support * n.n / pc.support AS lift
FROM ra JOIN p pa ON pa.items = ra.a JOIN p pc ON pc.items = [ra.c] JOIN n ON true
WHERE ra.support / pa.support >= 0.3
"""

PAIR_AFFINITY_SQL = f"""
WITH p AS (SELECT list_sort(items) AS items, support FROM ({levelwise_sql(RECEIPT_TX, RECEIPT_ITEMS, fraction=0.001, min_len=1, max_len=2)})),
n AS (SELECT count(*) AS n FROM ({RECEIPT_TX}))
SELECT x.items[1] AS item_a, x.items[2] AS item_b, pa.item_name AS name_a, pb.item_name AS name_b,
       x.support::BIGINT AS support_ab, x.support * n.n / (a.support * b.support) AS lift,
       x.support / (a.support + b.support - x.support) AS jaccard
FROM p x JOIN p a ON a.items = [x.items[1]] JOIN p b ON b.items = [x.items[2]] JOIN n ON true
LEFT JOIN products pa ON pa.item_id = x.items[1] LEFT JOIN products pb ON pb.item_id = x.items[2]
WHERE len(x.items) = 2
"""

CUSTOMER_ITEM_PAIRS_SQL = f"""
SELECT list_min(items) AS item_a, list_max(items) AS item_b, support::BIGINT AS support FROM ({levelwise_sql(
    'SELECT 0 AS k, customer_id AS tid FROM receipt_items WHERE customer_id IS NOT NULL GROUP BY customer_id',
    'SELECT DISTINCT 0 AS k, customer_id AS tid, item_id AS item FROM receipt_items WHERE customer_id IS NOT NULL AND qty > 0 AND item_id IS NOT NULL',
    fraction=0.05, max_len=2)})
"""

PATTERN_SHIFT_BETWEEN_MONTHS_SQL = f"""
WITH p AS (SELECT k, {pattern_of('items')} AS pattern FROM ({levelwise_sql(
    "SELECT * FROM (" + _MONTH_TX + ") WHERE k IN ('2026-02', '2026-05')",
    "SELECT * FROM (" + _MONTH_ITEMS + ") WHERE k IN ('2026-02', '2026-05')",
    fraction=0.002, max_len=2)})),
i AS ({_MONTH_ITEMS}),
pairs AS (SELECT x.k, least(x.item::VARCHAR, y.item::VARCHAR) || ' ' || greatest(x.item::VARCHAR, y.item::VARCHAR) AS pattern
          FROM i x JOIN i y ON x.tid = y.tid AND x.item < y.item WHERE x.k IN ('2026-02', '2026-05'))
SELECT pattern, count(*) FILTER (WHERE k = '2026-02')::BIGINT AS support_a,
       count(*) FILTER (WHERE k = '2026-05')::BIGINT AS support_b,
       CASE WHEN pattern NOT IN (SELECT pattern FROM p WHERE k = '2026-02') THEN 'new'
            WHEN pattern NOT IN (SELECT pattern FROM p WHERE k = '2026-05') THEN 'gone' ELSE 'kept' END AS status
FROM pairs WHERE pattern IN (SELECT pattern FROM p) GROUP BY pattern
"""

BUILD_BASKET_TABLE_SQL = """
SELECT txn_id, min(store_id) AS store_id, min(customer_id) AS customer_id, min(scanned_at) AS first_scan,
       coalesce(list_sort(list(DISTINCT item_id) FILTER (WHERE qty > 0 AND item_id IS NOT NULL)), []::BIGINT[]) AS items,
       count(DISTINCT line_no)::INTEGER AS n_lines, max(arrived_at) AS last_arrival
FROM receipt_items GROUP BY txn_id
"""

DEDUPLICATE_RECEIPT_SCANS_SQL = """
SELECT DISTINCT txn_id, line_no, store_id, customer_id, item_id, qty, unit_price, scanned_at, arrived_at
FROM receipt_items
"""

UPSERT_BASKET_TABLE_SQL = BUILD_BASKET_TABLE_SQL
STREAM_BASKET_UPSERT_SQL = BUILD_BASKET_TABLE_SQL

STREAM_ITEM_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT txn_id, line_no, item_id, qty FROM receipt_items)
SELECT item_id, count(DISTINCT txn_id)::BIGINT AS receipts, sum(qty)::BIGINT AS units
FROM s WHERE qty > 0 AND item_id IS NOT NULL GROUP BY item_id
"""

STREAM_LATE_SCAN_REPORT_SQL = """
WITH s AS (SELECT DISTINCT txn_id, line_no, scanned_at, arrived_at FROM receipt_items),
d AS (SELECT arrived_at::DATE AS arrival_day, epoch_us(arrived_at) - epoch_us(scanned_at) AS us FROM s)
SELECT arrival_day, count(*)::BIGINT AS scans,
       count(*) FILTER (WHERE us > 3600000000)::BIGINT AS late_1h,
       count(*) FILTER (WHERE us > 48 * 3600000000)::BIGINT AS late_48h,
       max(us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY arrival_day
"""

STREAM_HOURLY_TOP_ITEMS_SQL = """
WITH s AS (SELECT DISTINCT txn_id, line_no, item_id, qty, scanned_at FROM receipt_items),
c AS (SELECT date_trunc('hour', scanned_at) AS hour, item_id, count(DISTINCT txn_id) AS receipts
      FROM s WHERE qty > 0 AND item_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY receipts DESC, item_id) AS rank FROM c)
SELECT hour, rank::INTEGER AS rank, item_id, receipts::BIGINT AS receipts FROM r WHERE rank <= 5
"""

_KEPT = ("(SELECT DISTINCT ON (txn_id, line_no) * FROM receipt_items "
         "WHERE epoch_us(arrived_at) - epoch_us(scanned_at) <= 48 * 3600000000)")
_DAY_TX = f"SELECT min(scanned_at)::DATE::VARCHAR AS k, txn_id AS tid FROM {_KEPT} GROUP BY txn_id"
STREAM_DAILY_FREQUENT_PAIRS_SQL = f"""
SELECT k::DATE AS day, {pattern_of('items')} AS pattern, support::BIGINT AS support FROM ({levelwise_sql(
    _DAY_TX,
    "SELECT DISTINCT d.k, r.txn_id AS tid, r.item_id AS item FROM " + _KEPT + " r JOIN (" + _DAY_TX
    + ") d ON d.tid = r.txn_id WHERE r.qty > 0 AND r.item_id IS NOT NULL",
    fraction=0.01, max_len=2)})
"""

# --- merchandising ------------------------------------------------------------------

PRODUCT_GROUPS_SQL = f"""
WITH RECURSIVE p AS (SELECT list_sort(items) AS items, support FROM ({levelwise_sql(RECEIPT_TX, RECEIPT_ITEMS, fraction=0.005, min_len=1, max_len=2)})),
n AS (SELECT count(*) AS n FROM ({RECEIPT_TX})),
pairs AS (SELECT x.items[1] AS a, x.items[2] AS b FROM p x JOIN p a ON a.items = [x.items[1]] JOIN p b ON b.items = [x.items[2]]
          JOIN n ON true WHERE len(x.items) = 2 AND x.support * n.n >= 3 * a.support * b.support),
links AS (SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS item_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a
"""

PATTERN_REVENUE_SQL = f"""
WITH p AS ({levelwise_sql(RECEIPT_TX, RECEIPT_ITEMS, fraction=0.01)}),
i AS ({RECEIPT_ITEMS}),
held AS (SELECT items, support, tid FROM (SELECT items, support, unnest(items) AS item FROM p) JOIN i USING (item)
         GROUP BY items, support, tid HAVING count(*) = len(items)),
lines AS (SELECT DISTINCT ON (txn_id, line_no) * FROM receipt_items)
SELECT {pattern_of('items')} AS pattern, support::BIGINT AS support,
       sum(CASE WHEN unit_price IS NULL OR isnan(unit_price) THEN 0 ELSE qty * unit_price END) AS revenue
FROM held JOIN lines ON txn_id = tid AND list_contains(items, item_id) WHERE qty > 0 GROUP BY items, support
"""

RULE_LIFT_BY_DISCOUNT_SQL = f"""
WITH rules AS ({ASSOCIATION_RULES_SQL}),
i AS (SELECT txn_id, item_id::VARCHAR AS item, bool_or(coalesce(NOT isnan(unit_price) AND list_price - unit_price >= 0.005, false)) AS reduced
      FROM receipt_items LEFT JOIN products USING (item_id) WHERE qty > 0 AND item_id IS NOT NULL GROUP BY txn_id, item_id),
a AS (SELECT DISTINCT antecedent, unnest(string_split(antecedent, ' ')) AS item FROM rules),
held AS (SELECT antecedent, txn_id, bool_or(reduced) AS discounted FROM a JOIN i USING (item)
         GROUP BY antecedent, txn_id HAVING count(*) = len(string_split(antecedent, ' '))),
counted AS (SELECT r.antecedent, r.consequent, discounted, count(*) AS carriers, count(i.item) AS support
            FROM rules r JOIN held USING (antecedent) LEFT JOIN i ON i.txn_id = held.txn_id AND i.item = r.consequent
            GROUP BY ALL),
sold AS (SELECT item, count(*) AS sold FROM i GROUP BY item)
SELECT antecedent, consequent, discounted, carriers, support, support / carriers AS confidence,
       support / carriers * (SELECT count(DISTINCT txn_id) FROM receipt_items) / sold AS lift
FROM counted JOIN sold ON item = consequent
"""

_SOLD = """SELECT txn_id AS tid, item_id AS item, sum(CASE WHEN unit_price >= 0 AND isfinite(unit_price) THEN qty * unit_price ELSE 0 END) AS earned
FROM (SELECT DISTINCT ON (txn_id, line_no) * FROM receipt_items) WHERE qty > 0 AND item_id IS NOT NULL GROUP BY txn_id, item_id"""


def revenue_sets_sql(share: float, min_count: int) -> str:
    """All sets held by ``min_count`` receipts, their revenue carried along, then those that earn enough."""
    parts = [f"b AS ({_SOLD})", "o1 AS (SELECT tid, [item] AS items, item AS last, earned FROM b)"]
    for size in range(2, LEVELS + 1):
        parts.append(f"c{size} AS (SELECT o.tid, list_append(o.items, b.item) AS items, b.item AS last, o.earned + b.earned AS earned "
                     f"FROM o{size - 1} o JOIN b ON o.tid = b.tid AND b.item > o.last)")
        parts.append(f"f{size} AS (SELECT items, count(*) AS support, sum(earned) AS revenue FROM c{size} GROUP BY items HAVING count(*) >= {min_count})")
        parts.append(f"o{size} AS (SELECT c{size}.* FROM c{size} SEMI JOIN f{size} USING (items))")
    every = " UNION ALL ".join(f"SELECT * FROM f{size}" for size in range(2, LEVELS + 1))
    return (f"WITH {', '.join(parts)} SELECT {pattern_of('items')} AS pattern, support::BIGINT AS support, revenue FROM ({every}) "
            f"WHERE revenue >= {share!r}::DOUBLE * (SELECT sum(earned) FROM b)")


HIGH_REVENUE_ITEMSETS_SQL = revenue_sets_sql(0.002, 10)


def multilevel_sql(fraction: float) -> str:
    """Sets over products and what lies above them; a member never joins a set that holds something above or below it."""
    parts = [
        f"least AS (SELECT greatest(1, floor(count(DISTINCT txn_id) * {fraction!r}::DOUBLE)) AS m FROM receipt_items)",
        "sold AS (SELECT DISTINCT txn_id AS tid, item_id FROM receipt_items WHERE qty > 0 AND item_id IS NOT NULL)",
        "named AS (SELECT item_id, 'category:' || category AS c, 'department:' || department AS d FROM products)",
        "held AS (SELECT tid, 'product:' || item_id AS item FROM sold UNION SELECT tid, c FROM sold JOIN named USING (item_id) "
        "UNION SELECT tid, d FROM sold JOIN named USING (item_id))",
        "above AS (SELECT item, list(DISTINCT high) AS high FROM (SELECT 'product:' || item_id AS item, unnest([c, d]) AS high FROM named "
        "UNION ALL SELECT c, d FROM named) GROUP BY item)",
        "f1 AS (SELECT item FROM held GROUP BY item HAVING count(*) >= (SELECT m FROM least))",
        "b AS (SELECT tid, item, coalesce(high, []) AS high FROM held JOIN f1 USING (item) LEFT JOIN above USING (item))",
        "o1 AS (SELECT tid, [item] AS items, item AS last, high FROM b)",
    ]
    for size in range(2, LEVELS + 1):
        parts.append(f"c{size} AS (SELECT o.tid, list_append(o.items, b.item) AS items, b.item AS last, list_concat(o.high, b.high) AS high "
                     f"FROM o{size - 1} o JOIN b ON o.tid = b.tid AND b.item > o.last "
                     "WHERE NOT list_contains(o.high, b.item) AND NOT list_has_any(o.items, b.high))")
        parts.append(f"f{size} AS (SELECT items, count(*) AS support FROM c{size} GROUP BY items HAVING count(*) >= (SELECT m FROM least))")
        parts.append(f"o{size} AS (SELECT c{size}.* FROM c{size} SEMI JOIN f{size} USING (items))")
    every = " UNION ALL ".join(f"SELECT * FROM f{size}" for size in range(2, LEVELS + 1))
    return f"WITH {', '.join(parts)} SELECT items AS members, support::BIGINT AS support FROM ({every})"


MULTILEVEL_ITEMSETS_SQL = multilevel_sql(0.02)

_CELLS = """SELECT {'by': f, 'region': CASE WHEN contains(f, 'region') THEN region END,
    'store_format': CASE WHEN contains(f, 'store_format') THEN store_format END, 'month': CASE WHEN contains(f, 'month') THEN month END} AS k, tid
FROM (SELECT txn_id AS tid, min(store_id) AS store_id, strftime(min(scanned_at), '%Y-%m') AS month FROM receipt_items GROUP BY txn_id)
LEFT JOIN stores USING (store_id), (SELECT unnest(['', 'region', 'store_format', 'region+store_format', 'month', 'region+month',
    'store_format+month', 'region+store_format+month']) AS f)"""
PATTERN_CUBE_SQL = f"""
WITH thr AS (SELECT k, greatest(10, floor(count(*) * 0.01::DOUBLE))::BIGINT AS m FROM ({_CELLS}) GROUP BY k)
SELECT p.k['by'] AS fixed_by, p.k['region'] AS region, p.k['store_format'] AS store_format, p.k['month'] AS month,
       {pattern_of('p.items')} AS pattern, p.support::BIGINT AS support, thr.m AS min_count
FROM ({levelwise_sql(_CELLS, "SELECT DISTINCT k, tid, item_id AS item FROM (" + _CELLS + ") JOIN receipt_items ON txn_id = tid WHERE qty > 0 AND item_id IS NOT NULL",
                     fraction=0.01, floor_count=10)}) p JOIN thr ON p.k IS NOT DISTINCT FROM thr.k
"""

UNUSUAL_RECEIPTS_SQL = f"""
WITH p AS ({levelwise_sql(RECEIPT_TX, RECEIPT_ITEMS, fraction=0.01, min_len=1)}),
held AS (SELECT items, support, tid FROM (SELECT items, support, unnest(items) AS item FROM p) JOIN ({RECEIPT_ITEMS}) USING (item)
         GROUP BY items, support, tid HAVING count(*) = len(items)),
size AS (SELECT (SELECT count(*) FROM ({RECEIPT_TX})) AS n, (SELECT count(*) FROM p) AS f)
SELECT t.tid AS txn_id, count(items) AS n_patterns, coalesce(sum(support::DOUBLE / n) / any_value(f), 0) AS score
FROM ({RECEIPT_TX}) t LEFT JOIN held USING (tid), size GROUP BY t.tid
"""

LAST_CLICK_BEFORE_SALE_SQL = """
WITH s AS (SELECT DISTINCT txn_id, line_no, item_id, scanned_at FROM receipt_items WHERE qty > 0 AND item_id IS NOT NULL),
c AS (SELECT DISTINCT event_id, ts, query, clicked_item_id FROM search_events WHERE clicked_item_id IS NOT NULL),
l AS (SELECT txn_id, line_no, max({'ts': ts, 'event_id': event_id, 'query': query}) AS c FROM s JOIN c ON clicked_item_id = item_id AND ts <= scanned_at
      GROUP BY txn_id, line_no)
SELECT txn_id, line_no, item_id, scanned_at, c.event_id AS event_id, c.ts AS clicked_at, c.query AS query FROM s LEFT JOIN l USING (txn_id, line_no)
"""

# --- stored baskets --------------------------------------------------------------

DEDUPE_BASKET_ITEMS_SQL = """
SELECT tid, coalesce(list_distinct_ordered, []::VARCHAR[]) AS items,
       (coalesce(len(items), 0) - coalesce(len(list_distinct_ordered), 0))::INTEGER AS n_removed
FROM (SELECT tid, items,
        list_filter(items, lambda x, i: x IS NOT NULL AND list_position(items, x) = i) AS list_distinct_ordered
      FROM basket_sets)
"""

FORMAT_PATTERNS_SQL = """
SELECT tid, coalesce(array_to_string(list_sort(list_distinct(items)), ' '), '') AS pattern,
       coalesce(len(list_distinct(items)), 0)::INTEGER AS n_items
FROM basket_sets
"""

MINE_BASKET_SETS_SQL = f"""
SELECT list_sort(items) AS items, {pattern_of('items')} AS pattern, support::BIGINT AS support FROM ({levelwise_sql(
    'SELECT 0 AS k, tid FROM basket_sets',
    'SELECT DISTINCT 0 AS k, tid, unnest(items) AS item FROM basket_sets',
    fraction=0.01)})
"""


ORACLE_SQL = {
    "item_counts": ITEM_COUNTS_SQL,
    "item_occurrence_counts": ITEM_OCCURRENCE_COUNTS_SQL,
    "frequent_items": FREQUENT_ITEMS_SQL,
    "rank_items": RANK_ITEMS_SQL,
    "assign_item_groups": ASSIGN_ITEM_GROUPS_SQL,
    "tokenize_lines": TOKENIZE_LINES_SQL,
    "tokenize_lines_keep_empty": TOKENIZE_LINES_KEEP_EMPTY_SQL,
    "explode_items": EXPLODE_ITEMS_SQL,
    "parse_item_ids": PARSE_ITEM_IDS_SQL,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES_SQL,
    "encode_baskets": ENCODE_BASKETS_SQL,
    "decode_baskets": DECODE_BASKETS_SQL,
    "project_group_shards": PROJECT_GROUP_SHARDS_SQL,
    "prefix_counts": PREFIX_COUNTS_SQL,
    "conditional_baskets": CONDITIONAL_BASKETS_SQL,
    "mine_text_transactions": MINE_TEXT_TRANSACTIONS_SQL,
    "count_patterns": COUNT_PATTERNS_SQL,
    "write_patterns_plain": WRITE_PATTERNS_PLAIN_SQL,
    "write_patterns_tuple": WRITE_PATTERNS_TUPLE_SQL,
    "mine_with_single_items": MINE_WITH_SINGLE_ITEMS_SQL,
    "pattern_counts_by_length": PATTERN_COUNTS_BY_LENGTH_SQL,
    "support_sweep": SUPPORT_SWEEP_SQL,
    "support_threshold": SUPPORT_THRESHOLD_SQL,
    "maximal_itemsets": MAXIMAL_ITEMSETS_SQL,
    "closed_itemsets": CLOSED_ITEMSETS_SQL,
    "basket_size_histogram": BASKET_SIZE_HISTOGRAM_SQL,
    "validate_transaction_files": VALIDATE_TRANSACTION_FILES_SQL,
    "frequent_items_by_occurrence": FREQUENT_ITEMS_BY_OCCURRENCE_SQL,
    "itemsets_extending_set": ITEMSETS_EXTENDING_SET_SQL,
    "itemsets_containing_item": ITEMSETS_CONTAINING_ITEM_SQL,
    "mine_group_shards": MINE_GROUP_SHARDS_SQL,
    "merge_shard_patterns": MERGE_SHARD_PATTERNS_SQL,
    "mine_via_group_shards": MINE_VIA_GROUP_SHARDS_SQL,
    "mine_integer_text_transactions": MINE_INTEGER_TEXT_TRANSACTIONS_SQL,
    "brand_pairs_from_orders": BRAND_PAIRS_FROM_ORDERS_SQL,
    "brand_baskets_by_priority": BRAND_BASKETS_BY_PRIORITY_SQL,
    "supplier_pairs_from_orders": SUPPLIER_PAIRS_FROM_ORDERS_SQL,
    "part_pairs_from_orders": PART_PAIRS_FROM_ORDERS_SQL,
    "event_type_sets_by_user_day": EVENT_TYPE_SETS_BY_USER_DAY_SQL,
    "mine_receipt_baskets": MINE_RECEIPT_BASKETS_SQL,
    "mine_by_store": MINE_BY_STORE_SQL,
    "mine_by_month": MINE_BY_MONTH_SQL,
    "levelwise_itemsets_by_key": LEVELWISE_ITEMSETS_BY_KEY_SQL,
    "category_itemsets": CATEGORY_ITEMSETS_SQL,
    "department_itemsets_by_region": DEPARTMENT_ITEMSETS_BY_REGION_SQL,
    "label_patterns_with_names": LABEL_PATTERNS_WITH_NAMES_SQL,
    "top_k_patterns": TOP_K_PATTERNS_SQL,
    "top_pairs_per_store": TOP_PAIRS_PER_STORE_SQL,
    "association_rules": ASSOCIATION_RULES_SQL,
    "pair_affinity": PAIR_AFFINITY_SQL,
    "customer_item_pairs": CUSTOMER_ITEM_PAIRS_SQL,
    "pattern_shift_between_months": PATTERN_SHIFT_BETWEEN_MONTHS_SQL,
    "build_basket_table": BUILD_BASKET_TABLE_SQL,
    "deduplicate_receipt_scans": DEDUPLICATE_RECEIPT_SCANS_SQL,
    "product_groups": PRODUCT_GROUPS_SQL,
    "pattern_revenue": PATTERN_REVENUE_SQL,
    "rule_lift_by_discount": RULE_LIFT_BY_DISCOUNT_SQL,
    "high_revenue_itemsets": HIGH_REVENUE_ITEMSETS_SQL,
    "multilevel_itemsets": MULTILEVEL_ITEMSETS_SQL,
    "pattern_cube": PATTERN_CUBE_SQL,
    "unusual_receipts": UNUSUAL_RECEIPTS_SQL,
    "last_click_before_sale": LAST_CLICK_BEFORE_SALE_SQL,
    "dedupe_basket_items": DEDUPE_BASKET_ITEMS_SQL,
    "format_patterns": FORMAT_PATTERNS_SQL,
    "mine_basket_sets": MINE_BASKET_SETS_SQL,
    "incremental_pattern_refresh": MINE_RECEIPT_BASKETS_SQL,
    "upsert_basket_table": UPSERT_BASKET_TABLE_SQL,
    "stream_basket_upsert": STREAM_BASKET_UPSERT_SQL,
    "stream_item_counts": STREAM_ITEM_COUNTS_SQL,
    "stream_late_scan_report": STREAM_LATE_SCAN_REPORT_SQL,
    "stream_hourly_top_items": STREAM_HOURLY_TOP_ITEMS_SQL,
    "stream_daily_frequent_pairs": STREAM_DAILY_FREQUENT_PAIRS_SQL,
}
