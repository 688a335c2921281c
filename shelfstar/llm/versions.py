"""Document fingerprints that tell how much two texts differ.

A text's paragraphs are hashed into the cells of an invertible Bloom lookup
table; the table is the fingerprint. Two fingerprints are subtracted cell by
cell: paragraphs that both texts have cancel out, and peeling recovers the
digests of the others from cells that hold a single one. If a table is too full
to be peeled, the comparison is repeated with a larger one. Everything is SQL
expressions on arrays within a row, so nothing is shuffled for it.

A paragraph ends at a line break or sentence end. What is still long is cut where
two neighbouring words, or characters of scripts without spaces, have a certain
hash: an edit changes the paragraphs it touches only. Only a long run of letters
and digits without anything between them stays whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BREAKS = r"""\n+|(?<=[.!?])\s+|(?<=[.!?]["')”’»])\s+|(?<=[。！？｡؟۔।])(?![。！？｡؟۔।])"""
# Characters from which a paragraph is cut further, and after one in how many words.
LONG = 200
WORDS = 16
# After anything but letters and digits, and after each letter from Thai on.
_WORD_ENDS = r"(?<=[^\p{L}\p{M}\p{N}]|[\x{0E00}-\x{10FFFF}])(?!\z)"
# Cells in each of the three parts of a fingerprint; a paragraph is in one cell
# of each part.
WIDTH = 4
ROUNDS = 8
# Larger tables are split by digest into tables for about this many paragraphs,
# which keeps the work in proportion to the text.
TABLE_PARAGRAPHS = 8
# Neighbouring documents are looked up in ranges of ids of about this many rows. From
# MOST_RANGES on, ranges grow instead: their limits are part of every task.
RANGE_ROWS = 1000
MOST_RANGES = 1 << 16


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of the paragraphs; none for an empty text."""
    parts = F.filter(F.split(text, BREAKS), lambda p: p != "")
    return F.array_distinct(
        F.flatten(
            F.transform(parts, lambda p: F.when(F.length(p) < LONG, F.array(F.xxhash64(p))).otherwise(_cut(p)))
        )
    )


def _cut(part: Column) -> Column:
    """Digests of the pieces of a long paragraph."""

    def ends(words: Column) -> Column:
        def is_end(k: Column) -> Column:
            pair = F.xxhash64(F.get(words, k - 1), F.get(words, k))
            return (k == F.size(words) - 1) | (F.pmod(pair, F.lit(WORDS)) == 0)

        return F.filter(F.sequence(F.lit(0), F.size(words) - 1), is_end)

    def pieces(both: Column) -> Column:
        def digest(end: Column, k: Column) -> Column:
            start = F.coalesce(F.get(both["ends"], k - 1), F.lit(-1)) + 1
            return F.xxhash64(F.array_join(F.slice(both["words"], start + 1, end - start + 1), ""))

        return F.transform(both["ends"], digest)

    # One-element arrays, so that words and ends are found once.
    both = F.transform(F.array(F.split(part, _WORD_ENDS)), lambda w: F.struct(w.alias("words"), ends(w).alias("ends")))
    return F.flatten(F.transform(both, pieces))


def _at(key: str, width: str) -> str:
    """The three cells of a digest, one in each part of the table."""
    return f"""array(CAST(pmod({key}, {width}) AS INT), CAST({width} + pmod(shiftright({key}, 21), {width}) AS INT),
        CAST(2 * {width} + pmod(shiftright({key}, 42), {width}) AS INT))"""


def _table(keys: str, width: str, less: str = "") -> str:
    """Cells with the number of digests, their XOR and that of their checks; with
    `less`, the difference from the table of those digests, put in as minus one each.
    The cells of each digest are looked up once, in an array of one element."""

    def placed(own: str, n: int) -> str:
        return f"transform({own}, k -> named_struct('n', {n}, 'key', k, 'check', hash(k), 'at', {_at('k', width)}))"

    entries = f"concat({placed(keys, 1)}, {placed(less, -1)})" if less else placed(keys, 1)
    return f"""transform(array({entries}), p -> transform(sequence(0, CAST(3 * {width} - 1 AS INT)), i -> aggregate(p,
        named_struct('n', 0, 'key', 0L, 'check', 0),
        (s, k) -> if(array_contains(k.at, i),
            named_struct('n', s.n + k.n, 'key', s.key ^ k.key, 'check', s.check ^ k.check), s))))[0]"""


def _subtract(a: str, b: str) -> str:
    return f"""zip_with({a}, {b}, (x, y) ->
        named_struct('n', x.n - y.n, 'key', x.key ^ y.key, 'check', x.check ^ y.check))"""


def _peel(table: str, width: str) -> str:
    """Number of digests recovered from a difference of tables; null if some are left."""
    single = f"""transform(array_distinct(transform(
        filter(s.cells, c -> abs(c.n) = 1 AND c.check = hash(c.key)), c -> struct(c.n AS n, c.key AS key))),
        q -> named_struct('n', q.n, 'key', q.key, 'check', hash(q.key), 'at', {_at('q.key', width)}))"""
    # Rounds that follow one without a digest have nothing to do.
    return f"""aggregate(sequence(1, {ROUNDS}), named_struct('cells', {table}, 'found', 0, 'last', 1),
        (s, r) -> if(s.last = 0, s, transform(array({single}), p -> named_struct(
            'cells', if(size(p) = 0, s.cells, transform(s.cells, (c, i) -> aggregate(p, c,
                (x, q) -> if(array_contains(q.at, i),
                    named_struct('n', x.n - q.n, 'key', x.key ^ q.key, 'check', x.check ^ q.check), x)))),
            'found', s.found + size(p), 'last', size(p)))[0]),
        s -> if(exists(s.cells, c -> c.n != 0 OR c.key != 0), CAST(NULL AS INT), s.found))"""


def fingerprint(keys: str) -> Column:
    """The table of the digests in column `keys`."""
    return F.expr(_table(keys, str(WIDTH)))


def as_text(table: str) -> Column:
    """A fingerprint as hexadecimal digits: 4 for the number, 16 for the digests
    and 8 for the checks of each cell."""
    return F.expr(
        f"""array_join(transform({table}, c -> lower(concat(
            lpad(right(hex(CAST(c.n AS BIGINT)), 4), 4, '0'), lpad(hex(c.key), 16, '0'),
            lpad(right(hex(CAST(c.check AS BIGINT)), 8), 8, '0')))), '')"""
    )


def likeness(a: str, b: str, table_a: str, table_b: str) -> Column:
    """Share of paragraphs, 0 to 1, that two texts have in common, from their
    digests (columns `a`, `b`) and fingerprints; 1 for two texts without any.

    The fingerprints are compared first. If they hold too many differences,
    larger tables follow, up to eight times the size that nearly always does;
    the sets themselves settle what is left."""
    small = _peel(_subtract(table_a, table_b), str(WIDTH))
    groups = f"CAST(ceil((size({a}) + size({b})) / {TABLE_PARAGRAPHS}) AS INT)"

    def larger(x: str, y: str, factor: int) -> str:
        width = f"{factor * (TABLE_PARAGRAPHS // 2 + 2)}"
        return _peel(_table(x, width, y), width)

    def own(keys: str) -> str:
        return f"filter({keys}, k -> pmod(shiftright(k, 40), m) = g)"

    exact = "size(array_except(p.x, p.y)) + size(array_except(p.y, p.x))"
    # The number of groups, `m`, is found once.
    retried = f"""transform(array({groups}), m -> aggregate(
        transform(sequence(0, m - 1), g -> named_struct('x', {own(a)}, 'y', {own(b)})),
        0, (d, p) -> d + coalesce({', '.join(larger('p.x', 'p.y', f) for f in (1, 3, 8))}, {exact})))[0]"""
    return F.expr(
        f"""if(size({a}) + size({b}) = 0, 1D,
            1D - coalesce({small}, {retried}) / (size({a}) + size({b})))"""
    )


def _longs(values: list[int]) -> Column:
    """A constant array, however long, as one literal."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _range_of(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted `cuts` are below a value, so that equal values share a
    range. The cuts are searched in blocks first."""
    if not cuts:
        return F.lit(0)
    block = math.isqrt(len(cuts)) + 1
    ends = cuts[block - 1 :: block]
    full = F.size(F.filter(_longs(ends), lambda c: c < value)) if ends else F.lit(0)
    return full * block + F.size(F.filter(F.slice(_longs(cuts), full * block + 1, F.lit(block)), lambda c: c < value))


def with_next(docs: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """`docs` with column `next`, a struct of `columns` of the row with the next
    larger id; the last row gets the first. A null id is smaller than any other,
    and rows with the same id follow each other.

    Ids are cut into ranges of about equal numbers of rows. The first row of
    each range is also sent to the range before it, so that no order over all
    rows is needed in one place."""
    lowest = -(1 << 63)
    rows = docs.withColumn("_order", F.coalesce(F.col(id_col).cast("long"), F.lit(lowest).cast("long")))
    ranges = min(rows.count() // RANGE_ROWS + 1, MOST_RANGES)
    limits = [k / ranges for k in range(1, ranges)]
    cuts = rows.select(F.percentile_approx("_order", limits, 10 * ranges)).first()[0] if limits else []
    rows = rows.withColumn("_range", _range_of(F.col("_order"), sorted(set(cuts or []))))
    first = sorted(rows.groupBy("_range").agg(F.min("_order")).collect())
    if not first:
        return docs.withColumn("next", F.struct(*columns))
    # By range: its first id and the range before it; the first range follows the last.
    own, before = [lowest] * (first[-1][0] + 1), [0] * (first[-1][0] + 1)
    for k, (number, order) in enumerate(first):
        own[number], before[number] = order, first[k - 1][0]
    home = F.struct(F.col("_range").alias("at"), F.lit(0).alias("guest"))
    visit = F.struct(F.get(_longs(before), F.col("_range")).cast("int").alias("at"), F.lit(1).alias("guest"))
    leads = F.col("_order") == F.get(_longs(own), F.col("_range"))
    sent = rows.withColumn("_home", F.explode(F.when(leads, F.array(home, visit)).otherwise(F.array(home))))
    order = Window.partitionBy("_home.at").orderBy("_home.guest", "_order", *[F.xxhash64(c) for c in columns[:1]])
    return (
        sent.withColumn("next", F.lead(F.struct(*columns)).over(order))
        .where("_home.guest = 0")
        .drop("_order", "_range", "_home")
    )


def compare_versions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, whose last
    quarter is replaced by the beginning of the next document: id, n_chars,
    edited_text, fingerprint, edited_fingerprint, near_edited and near_next (the
    share of paragraphs in common with the edited version and the next text).

    Null texts are empty. A single row is its own next document. Repeated rows
    are compared like any other; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Found once per text: the next document's come along with it.
    rows = rows.withColumn("own", digests(F.col("text"))).withColumn("own_table", fingerprint("own"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    pairs = (
        with_next(rows, "id", ["text", "own", "own_table"])
        .withColumn("n_chars", F.length("text").cast("long"))
        .withColumn(
            "edited_text",
            F.concat(
                F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int")),
                F.substring("next.text", F.lit(1), quarter),
            ),
        )
        .select(
            "id", "n_chars", "edited_text", "own", "own_table", digests(F.col("edited_text")).alias("edited"),
            F.col("next.own").alias("following"), F.col("next.own_table").alias("following_table"),
        )
        .withColumn("edited_table", fingerprint("edited"))
    )
    return pairs.select(
        F.col("id").alias(id_col), "n_chars", "edited_text",
        as_text("own_table").alias("fingerprint"), as_text("edited_table").alias("edited_fingerprint"),
        likeness("own", "edited", "own_table", "edited_table").alias("near_edited"),
        likeness("own", "following", "own_table", "following_table").alias("near_next"),
    )
