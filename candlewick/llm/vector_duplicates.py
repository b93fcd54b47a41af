"""Near-duplicate vectors by exact cosine, with most pairs ruled out by 8-bit products.

Vectors of one label are dealt to blocks, and each two blocks form a tile for
one task. In a tile, 8-bit copies are multiplied first. The length of what
rounding took off each vector bounds how far such a product can be from the
true one, so only pairs that may reach the threshold are computed again in
double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.components import components
from candlewick.llm.tables import stored

#: Vectors in a block; a tile holds two blocks.
BLOCK = 2000


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signed 8-bit values of unit vectors, their scales, the lengths of the rounded vectors and of the errors."""
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None])
    rounded = small * scale[:, None]
    return small.astype(np.int8), scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(unit - rounded, axis=1)


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of unit vectors whose product is at least ``threshold``."""
    a, scale_a, length_a, error_a = quantise(left)
    b, scale_b, length_b, error_b = quantise(right)
    exact = np.float32 if left.shape[1] * 127 ** 2 < 1 << 24 else np.float64  # holds sums of 8-bit products
    near = (a.astype(exact) @ b.astype(exact).T) * scale_a[:, None] * scale_b
    off = np.outer(length_a, error_b) + np.outer(error_a, length_b) + np.outer(error_a, error_b) + 1e-9
    i, j = np.nonzero(near + off >= threshold)
    found = [np.einsum("ij,ij->i", left[i[k:k + 65_536]], right[j[k:k + 65_536]]) >= threshold
             for k in range(0, len(i), 65_536)]
    sure = np.concatenate(found) if found else np.zeros(0, bool)
    return i[sure], j[sure]


def _compare(tile: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """For each vector with links in the tile: how many vectors it links to, and the smallest id that it reaches."""
    unit = np.stack(tile.embedding.to_numpy()).astype(np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, copies = tile.vec_id.to_numpy(), tile.copies.to_numpy()
    alone = tile.i.iloc[0] == tile.j.iloc[0]
    first = np.arange(len(tile)) if alone else np.flatnonzero(tile.block == tile.i)
    second = first if alone else np.flatnonzero(tile.block == tile.j)
    x, y = similar_pairs(unit[first], unit[second], threshold)
    x, y = first[x], second[y]
    x, y = (x[x < y], y[x < y]) if alone else (x, y)
    links = np.bincount(x, copies[y], len(tile)) + np.bincount(y, copies[x], len(tile))
    reach, before = ids.copy(), None
    while before is None or (reach != before).any():
        before = reach.copy()
        np.minimum.at(reach, x, before[y])
        np.minimum.at(reach, y, before[x])
    linked = np.flatnonzero(links)
    return pd.DataFrame({"id": ids[linked], "links": links[linked].astype(np.int64), "reach": reach[linked]})


def vector_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``threshold``, and the groups they form.

    ``vectors`` has unique ``vec_id``, ``embedding`` and ``label``; other
    columns are ignored. A vector that is null, all zero or holds a null or
    non-finite component, one without a label, and vectors of different
    length link with nothing. Equal vectors are compared once. Returns
    ``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable) and
    ``kept``, which is true for that id.

    Work grows with the square of a label's distinct vectors; the rows that
    leave a tile grow with its vectors, never with its pairs.
    """
    usable = ("label IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x != 0) AND forall(embedding, "
              "x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    keyed = vectors.select("vec_id", "label", "embedding", F.expr(
        f"CASE WHEN {usable} THEN sha2(array_join(cast(embedding AS array<string>), ','), 256) END").alias("digest"))
    classes = stored(keyed.where("digest IS NOT NULL").groupBy("label", "digest").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "vector_classes")
    firsts = keyed.select("vec_id", "label", "embedding", F.size("embedding").alias("width")).join(
        classes.select(F.col("class_id").alias("vec_id"), "copies"), "vec_id")
    blocks = classes.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    tiles = firsts.join(blocks, "label").withColumn("block", F.expr("cast(pmod(xxhash64(vec_id), blocks) AS int)")) \
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))) \
        .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
    found = stored(tiles.groupBy("label", "width", "i", "j").applyInPandas(
        lambda tile: _compare(tile, threshold), "id bigint, links bigint, reach bigint"), "vector_links")
    groups = components(found.where("id != reach").selectExpr("id AS a", "reach AS b"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(counts.withColumnRenamed("id", "class_id"), "class_id", "left").join(
        groups.withColumnRenamed("id", "class_id"), "class_id", "left").select(
        "label", "digest", F.expr("copies - 1 + coalesce(links, 0)").alias("n_links"),
        F.coalesce("component_id", "class_id").alias("component_id"))
    return keyed.select("vec_id", "label", "digest").join(known, ["label", "digest"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.expr("vec_id = component_id"))
