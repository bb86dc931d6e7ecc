"""Hard negatives for contrastive training: rows close to an anchor that carry another label.

Every row gets a one-bit code: the signs of its rotated vector, stored with
its alignment, the inner product of the vector and its normed code.  An
anchor is rounded to four bit planes, so popcounts give its product with a
code.  What code and planes leave out is bounded by the Cauchy-Schwarz
inequality.  That gives each score an interval which surely holds it, and only
rows whose interval reaches the wanted range are scored, in integers.

The anchors meet all rows in blocks of bounded size.  Each block returns its
best rows for each anchor, and Spark ranks those.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowcase.llm.text_batches import map_texts
from flowcase.session import land

# Bits of each component of an anchor.
PLANES = 4

# Rows and anchors of one block, and anchors scored at a time within it.
BLOCK_ROWS = 8192
ANCHORS_AT_ONCE = 128

ROTATION_SEED = 11

# Largest component whose products still add up within a long.
LARGEST = 1 << 26

CODED = "vec_id long, label int, vector binary, code binary, align double, size double"


def rotation(width: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng(ROTATION_SEED).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def pack_bits(signs: np.ndarray) -> np.ndarray:
    """Rows of booleans as 64-bit words."""
    return np.packbits(signs, axis=1).view(np.uint64)


def encode_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, alignments and lengths of integer vectors, whose width is a multiple of 64."""
    turned = vectors.astype(float) @ rotation(vectors.shape[1])
    align = np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1])
    return pack_bits(turned >= 0), align, np.linalg.norm(turned, axis=1)


def score_intervals(anchors: np.ndarray, code: np.ndarray, align: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of every anchor (rows of the result) with every coded row."""
    width = anchors.shape[1]
    turned = anchors.astype(float) @ rotation(width)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / ((1 << PLANES) - 1), 1e-9)
    levels = np.rint((turned - low) / step).astype(np.int64)
    rounded = low + step * levels

    def common(words: np.ndarray) -> np.ndarray:
        return sum(np.bitwise_count(words[:, None, w] & code[None, :, w]).astype(np.int32) for w in range(code.shape[1]))

    weighted = sum(common(pack_bits(levels >> p & 1 == 1)) << p for p in range(PLANES))
    ones = np.bitwise_count(code).sum(axis=1)
    along = (2 * (low * ones + step * weighted) - rounded.sum(axis=1, keepdims=True)) / math.sqrt(width)
    beside = np.sqrt(np.maximum((rounded**2).sum(axis=1, keepdims=True) - along**2, 0))
    rest = np.sqrt(np.maximum(size**2 - align**2, 0))
    lost = np.linalg.norm(turned - rounded, axis=1, keepdims=True) * size
    # The last term covers rounding of these sums themselves.
    spread = beside * rest + lost + 1 + 1e-9 * np.linalg.norm(turned, axis=1, keepdims=True) * size
    return along * align - spread, along * align + spread


def exact_scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products: by floating point where no sum can be rounded, else by integers."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * anchors.shape[1]
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return (anchors.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


def best_of(scores: np.ndarray, open_: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest open scores of each row, ties by smaller id."""
    least = np.iinfo(np.int64).min
    shown = np.where(open_, scores, least)
    if shown.shape[1] > count:
        open_ = open_ & (shown >= np.partition(shown, -count, axis=1)[:, -count, None])
    a, c = np.nonzero(open_)
    order = np.lexsort((ids[c], -scores[a, c], a))
    a, c = a[order], c[order]
    first = np.searchsorted(a, a)
    keep = np.arange(len(a)) - first < count
    return a[keep], c[keep]


class _Coded:
    """The columns of one block as arrays; of rows with one id the least remains."""

    def __init__(self, table: pa.Table, kind: str, width: int):
        table = table.sort_by([("vec_id", "ascending"), ("label", "ascending"), ("vector", "ascending")])
        ids = table["vec_id"].to_numpy()
        table = table.take(np.unique(ids, return_index=True)[1])
        n = table.num_rows

        def flat(name: str, dtype: str, columns: int) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), dtype).reshape(n, columns)

        self.ids, self.label = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.vector, self.code = flat("vector", kind, width), flat("code", "u8", width // 64)
        self.align, self.size = table["align"].to_numpy(), table["size"].to_numpy()
        self.wanted = table["wanted"].to_pylist() if "wanted" in table.column_names else None


def _near(anchors: _Coded, at: np.ndarray, rows: _Coded, among: np.ndarray, low: np.ndarray | None, high: np.ndarray | None, count: int):
    """Scores of the rows whose interval meets ``low`` to ``high``, or that may be among the ``count`` best."""
    least, most = score_intervals(anchors.vector[at], rows.code[among], rows.align[among], rows.size[among])
    others = rows.ids[among][None] != anchors.ids[at][:, None]
    if low is None:
        bounds = np.where(others, least, -np.inf)
        low = np.partition(bounds, -count, axis=1)[:, -count] if len(among) > count else np.full(len(at), -np.inf)
        high = np.full(len(at), np.inf)
    open_ = others & (most >= low[:, None]) & (least <= high[:, None])
    reached = open_.any(axis=0)
    return exact_scores(anchors.vector[at], rows.vector[among[reached]]), open_[:, reached], among[reached]


def _positives(anchors: _Coded, rows: _Coded, count: int) -> list[np.ndarray]:
    found = []
    for label in np.unique(anchors.label):
        of_label, among = np.flatnonzero(anchors.label == label), np.flatnonzero(rows.label == label)
        for start in range(0, len(of_label), ANCHORS_AT_ONCE):
            at = of_label[start : start + ANCHORS_AT_ONCE]
            scores, open_, reached = _near(anchors, at, rows, among, None, None, count)
            a, c = best_of(scores, open_, rows.ids[reached], count)
            found.append(np.stack([anchors.ids[at[a]], rows.ids[reached[c]], scores[a, c]]))
    return found


def _negatives(anchors: _Coded, rows: _Coded, count: int, floor: int) -> list[np.ndarray]:
    found = []
    for label in np.unique(anchors.label):
        of_label, among = np.flatnonzero(anchors.label == label), np.flatnonzero(rows.label != label)
        for start in range(0, len(of_label), ANCHORS_AT_ONCE):
            at = of_label[start : start + ANCHORS_AT_ONCE]
            wanted = [anchors.wanted[i] for i in at]
            low = np.array([min(w) * floor // 100 for w in wanted], float)
            high = np.array([max(w) for w in wanted], float)
            scores, open_, reached = _near(anchors, at, rows, among, low, high, count)
            for place in range(max(map(len, wanted))):
                has = np.array([len(w) > place for w in wanted])
                top = np.array([w[place] if len(w) > place else 0 for w in wanted])[:, None]
                fits = open_ & has[:, None] & (scores <= top) & (100 * scores >= floor * top)
                a, c = best_of(scores, fits, rows.ids[reached], count)
                found.append(np.stack([anchors.ids[at[a]], rows.ids[reached[c]], scores[a, c], top[a, 0]]))
    return found


def _in_blocks(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, search, names: list[str]) -> DataFrame:
    """Let every block of anchors meet every block of rows; ``search`` returns what it finds in one pair of blocks."""
    row_blocks, anchor_blocks = -(-n_rows // BLOCK_ROWS) or 1, -(-n_anchors // BLOCK_ROWS) or 1

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        )

    schema = pa.schema([(name, pa.int64()) for name in names])

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found = search(left, right) if left.num_rows and right.num_rows else []
        columns = np.concatenate(found, axis=1) if found else np.empty((len(names), 0), np.int64)
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    anchors = anchors.toDF(*anchors.columns)  # columns of its own, since both sides come from one table
    left = dealt(anchors, "_a", anchor_blocks, "_r", row_blocks).groupBy("_a", "_r")
    right = dealt(rows, "_r", row_blocks, "_a", anchor_blocks).groupBy("_a", "_r")
    return left.cogroup(right).applyInArrow(run, ", ".join(f"{n} long" for n in names))


def _ranked(found: DataFrame, keys: list[str], other: str, score: str, count: int) -> DataFrame:
    """The ``count`` best of each key over all blocks."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def coded_vectors(rows: DataFrame, scale: int) -> tuple[DataFrame, str, int]:
    """The usable rows with integer vectors and codes, and the integers' type and number per vector."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    plain = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(plain, F.lit(False)))
    usable = usable.select("vec_id", F.col("label").cast("int").alias("label"), whole.alias("embedding"))
    extent = usable.agg(F.max(F.size("embedding")), F.max(F.array_max(F.transform("embedding", F.abs)))).first()
    width, kind = -(-(extent[0] or 1) // 64) * 64, "i2" if (extent[1] or 0) < 2**15 else "i4"

    def encode(columns: list[list]) -> list[list]:
        vectors = np.zeros((len(columns[0]), width), np.int64)
        for i, v in enumerate(columns[2]):
            vectors[i, : len(v)] = v
        code, align, size = encode_vectors(vectors)
        packed = [v.tobytes() for v in vectors.astype(kind)]
        return [columns[0], columns[1], packed, [c.tobytes() for c in code], align.tolist(), size.tolist()]

    return land(map_texts(usable, encode, CODED), "coded_vectors"), kind, width


def hard_negatives(
    rows: DataFrame, every: int = 100, scale: int = 256, positives: int = 5, negatives: int = 5, floor: int = 80
) -> DataFrame:
    """Negatives that score at least ``floor`` per cent of a positive, and no more than it.

    ``rows`` has vec_id, label and embedding.  Components become
    ``floor(scale * x)`` and a score is an integer inner product.  Anchors are
    the rows whose id is divisible by ``every``.  An anchor's positives are its
    ``positives`` best other rows of the same label; for each, the
    ``negatives`` best rows of other labels within the range are returned as
    ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Equal scores rank by smaller id.

    Rows without a label or vector, or with a null or non-finite component,
    take no part, nor do those with a component of ``LARGEST`` or more after
    scaling, whose scores may not fit a long.  Shorter vectors count as ending
    in zeros.  Of rows with one id the least counts.  Other columns are
    ignored; an empty table, or one without anchors, gives an empty result.
    """
    coded, kind, width = coded_vectors(rows, scale)
    anchors = coded.where(F.col("vec_id") % every == 0)
    n_rows, n_anchors = coded.count(), anchors.count()

    def blocks(left: pa.Table, right: pa.Table) -> tuple[_Coded, _Coded]:
        return _Coded(left, kind, width), _Coded(right, kind, width)

    close = _in_blocks(
        coded, anchors, n_rows, n_anchors, lambda a, r: _positives(*blocks(a, r), positives),
        ["anchor_id", "positive_id", "positive_score"],
    )
    pairs = land(_ranked(close, ["anchor_id"], "positive_id", "positive_score", positives).drop("rank"), "positives")
    wanted = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("wanted"))
    found = _in_blocks(
        coded, anchors.join(wanted, "vec_id"), n_rows, n_anchors,
        lambda a, r: _negatives(*blocks(a, r), negatives, floor),
        ["anchor_id", "negative_id", "negative_score", "positive_score"],
    )
    best = _ranked(found, ["anchor_id", "positive_score"], "negative_id", "negative_score", negatives)
    return pairs.join(best, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
