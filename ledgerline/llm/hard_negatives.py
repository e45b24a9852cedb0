"""Hard negatives: rows of another label that score almost as high with an anchor as its positives.

All vectors are written once as Parquet, ordered by label and along a Hilbert curve through all dimensions, so
that neighbours lie together.  Each run of ``BLOCK_ROWS`` rows is a block, and a zone map keeps the lowest and
highest component of each dimension in it.  From these, interval arithmetic bounds the score of an anchor
with any row of the block.  An anchor reads only blocks that can hold a row for one of its windows of scores, and
a block that lies wholly in a window and has enough rows raises the window's lower end for all others.

Blocks meet the anchors that read them in groups of bounded size: anchors are dealt into shares, and each
share and block is one group.  Every group returns the best few rows of each window, and the best of those remain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.vectors import matrix, whole_vectors
from ledgerline.session import saved

#: Rows of a block, as a power of two.
BLOCK_BITS = 12
BLOCK_ROWS = 1 << BLOCK_BITS
#: Anchors that meet a block in one group, and zone maps that meet a share of anchors, at most (by chance slightly more).
SHARE_ANCHORS = 1 << 14
PAGE_BLOCKS = 1 << 10
#: Bits of each dimension that order the curve.
CURVE_BITS = 2
_CHUNK = 128
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Places on the Hilbert curve of points (rows) with coordinates below ``2 ** bits``; bytes sort like places.

    Level by level, from the coarsest bit, the curve's pattern is mirrored or has two axes swapped,
    depending on the half in which the point lies; the Gray code of what remains is the place.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in axes:
            upper = (axis >> level) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turned = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= turned
    digits = [(axis >> level) & 1 for level in range(bits - 1, -1, -1) for axis in axes]
    return [row.tobytes() for row in np.packbits(np.array(digits, np.uint8).T, axis=1)]


def ordered_blocks(rows: DataFrame, size: int) -> DataFrame:
    """``block, label, vec_id, vector`` saved in the order of label and curve; ``rows`` has the last three."""
    ends = rows.selectExpr(*(f"{end}(vector[{d}])" for end in ("min", "max") for d in range(size))).first()
    low = np.array([x or 0 for x in ends[:size]], np.int64)
    width = np.array([x or 0 for x in ends[size:]], np.int64) - low + 1

    def place(vectors: pd.Series) -> pd.Series:
        points = np.stack(vectors.to_list()).astype(np.int64) if len(vectors) else np.zeros((0, size), np.int64)
        return pd.Series(hilbert_keys(((points - low) << CURVE_BITS) // width), dtype=object)

    order = ["label", "place", "vec_id"]
    sorted_rows = rows.withColumn("place", F.pandas_udf(place, "binary")("vector")).repartitionByRange(*order).sortWithinPartitions(*order)
    # The id counts the rows of each partition from 0 in its low bits.
    number = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    return saved(sorted_rows.select(number.alias("block"), "label", "vec_id", "vector"), "blocks")


def zone_maps(blocks: DataFrame, size: int) -> DataFrame:
    """``block, block_label, rows, box``: the lowest and highest component of each dimension, by block and label."""
    box = ", ".join(f"struct(min(vector[{d}]) AS low, max(vector[{d}]) AS high)" for d in range(size))
    return blocks.groupBy("block", F.col("label").alias("block_label")).agg(F.count(F.lit(1)).alias("rows"), F.expr(f"array({box})").alias("box"))


def _bound(pick: str) -> F.Column:
    """The lowest (``least``) or highest (``greatest``) score that a vector can have with a row in a box."""
    ends = f"zip_with(vector, box, (v, z) -> {pick}(bigint(v) * z.low, bigint(v) * z.high))"
    return F.expr(f"aggregate({ends}, 0L, (total, x) -> total + x)")


def _by_anchor(windows: DataFrame) -> DataFrame:
    """One row per anchor, with the list of its windows."""
    return windows.groupBy("anchor_id").agg(
        F.any_value("label").alias("label"), F.any_value("vector").alias("vector"),
        F.collect_list(F.struct("positive_id", "low", "high")).alias("windows"),
    )


def chosen_blocks(windows: DataFrame, zones: DataFrame, same_label: bool, count: int) -> DataFrame:
    """Each anchor with its windows and every block that can hold one of the first ``count`` rows of a window."""
    pages, shares = 1 + zones.count() // PAGE_BLOCKS, 1 + windows.select("anchor_id").distinct().count() // SHARE_ANCHORS
    paged = zones.withColumn("page", F.pmod(F.xxhash64("block", "block_label"), F.lit(pages)))
    paged = paged.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

    def bounded(anchors: DataFrame) -> DataFrame:
        dealt = anchors.withColumn("share", F.pmod(F.xxhash64("anchor_id"), F.lit(shares)).cast("int"))
        dealt = dealt.withColumn("page", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(pages - 1).cast("bigint"))))
        allowed = F.col("label") == F.col("block_label") if same_label else F.col("label") != F.col("block_label")
        return dealt.join(paged, ["page", "share"]).where(allowed).withColumn("least", _bound("least")).withColumn("most", _bound("greatest"))

    whole = bounded(_by_anchor(windows)).select("anchor_id", "rows", "least", "most", F.explode("windows").alias("w"))
    # One row more than needed, as the anchor itself does not count.
    whole = whole.where((F.col("least") >= F.col("w.low")) & (F.col("most") <= F.col("w.high")) & (F.col("rows") > count))
    floors = whole.groupBy("anchor_id", F.col("w.positive_id").alias("positive_id")).agg(F.max("least").alias("floor"))
    raised = windows.join(floors, ["anchor_id", "positive_id"], "left").withColumn("low", F.greatest("low", "floor"))
    meets = F.exists("windows", lambda w: (F.col("most") >= w["low"]) & (F.col("least") <= w["high"]))
    return bounded(_by_anchor(raised)).where(meets).select("share", "block", "block_label", "anchor_id", "vector", "windows")


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products; as doubles where these hold every partial sum exactly."""
    if not a.size or int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def first_rows(blocks: DataFrame, zones: DataFrame, windows: DataFrame, same_label: bool, count: int) -> DataFrame:
    """``anchor_id, positive_id, vec_id, score, rank``: the first ``count`` rows of every window.

    ``windows`` has ``anchor_id, positive_id, label, vector, low, high`` and asks for scores from ``low`` to ``high``
    among rows of the same label, or of others.  High scores come first, of equal ones the smaller ids.
    """
    reads = saved(chosen_blocks(windows, zones, same_label, count), "reads")
    wanted = reads.select(F.col("share").alias("part"), F.col("block").alias("part_block"), F.col("block_label").alias("part_label")).distinct()
    copies = blocks.join(wanted, (F.col("block") == F.col("part_block")) & (F.col("label") == F.col("part_label")))
    schema = "anchor_id bigint, positive_id bigint, vec_id bigint, score bigint"

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        rows = rows.sort_by("vec_id")
        ids, candidates = rows["vec_id"].to_numpy(), matrix(rows["vector"])
        for start in range(0, anchors.num_rows, _CHUNK):
            part = anchors.slice(start, _CHUNK).combine_chunks()
            listed = part["windows"].combine_chunks()
            window, owner = listed.flatten(), listed.value_parent_indices().to_numpy()
            low, high, positive = (window.field(name).to_numpy(zero_copy_only=False) for name in ("low", "high", "positive_id"))
            anchor = part["anchor_id"].to_numpy()[owner]
            score = _scores(matrix(part["vector"]), candidates)[owner]
            fits = (score >= low[:, None]) & (score <= high[:, None]) & (ids != anchor[:, None])
            if len(ids) > count:
                ranked = np.where(fits, score, _LOWEST)
                fits &= score >= np.partition(ranked, -count, axis=1)[:, -count, None]
            w, r = np.nonzero(fits)
            order = np.lexsort((r, -score[w, r], w))
            w, r = w[order], r[order]
            first = np.arange(len(w)) - np.searchsorted(w, w) < count
            w, r = w[first], r[first]
            found.append(pa.table([anchor[w], positive[w], ids[r], score[w, r]], names=["anchor_id", "positive_id", "vec_id", "score"]))
        return pa.concat_tables(found)

    groups = copies.select("part", "part_block", "part_label", "vec_id", "vector").groupBy("part", "part_block", "part_label")
    best = reads.groupBy("share", "block", "block_label").cogroup(groups).applyInArrow(search, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    rows: DataFrame, anchor: F.Column, column: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 5, margin: int = 80
) -> DataFrame:
    """The best ``negatives`` of every anchor and each of its best ``positives``.

    ``rows`` has ``vec_id``, ``label`` and the vector ``column``; rows on which ``anchor`` is true are anchors.  Components
    count as integers in units of ``1 / scale``, and a score is the inner product with the anchor.  Positives are the
    best rows of the anchor's label.  Negatives are the best rows of other labels that score at least ``margin`` percent of the
    positive and at most as much.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a NULL id, label or vector, or with a NULL or non-finite component, take no part.  In vectors of
    different sizes, missing components are 0.  Repeated rows count one by one, but rows with an anchor's id make one
    anchor (the smallest label and vector) and are no partners of it.  Anchors without positives or negatives give no
    row, nor does an empty table.  Other columns are ignored.
    """
    given = whole_vectors(rows.where(anchor.isNotNull() & F.col("vec_id").isNotNull() & F.col("label").isNotNull()), column, scale)
    given = given.select("vec_id", "label", "vector", anchor.alias("leads"))
    size = max(1, given.agg(F.max(F.size("vector"))).first()[0] or 1)
    padding = F.array_repeat(F.lit(0), F.lit(size) - F.size("vector"))
    given = given.withColumn("vector", F.concat("vector", padding))
    blocks = ordered_blocks(given.select("vec_id", "label", "vector"), size)
    zones = saved(zone_maps(blocks, size), "zones")
    leading = given.where("leads").groupBy(F.col("vec_id").alias("anchor_id")).agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = saved(leading.select("anchor_id", "row.*"), "anchors")

    everything = anchors.withColumns({"positive_id": F.col("anchor_id"), "low": F.lit(_LOWEST), "high": F.lit(_HIGHEST)})
    near = first_rows(blocks, zones, everything, True, positives)
    near = saved(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Below 0 the lower end would be above the upper one.
    low = F.expr(f"(positive_score * {margin} + 99) div 100")
    windows = anchors.join(near.where("positive_score >= 0").distinct(), "anchor_id").withColumns({"low": low, "high": F.col("positive_score")})
    far = first_rows(blocks, zones, windows.drop("positive_score"), False, negatives)
    return far.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
