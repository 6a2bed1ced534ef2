"""Near-duplicate embeddings: all pairs above a cosine, counted and grouped, without listing them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acqflow.llm.components import connected_components
from acqflow.llm.shared import stored

BLOCKS = 4
GRID_AXES = 2  # axes of each block that form its grid
CELL_RADII = 3  # width of a grid cell, in radii of the block's range
TILE = 4096
_SLACK = 1e-9


class Subspaces:
    """A fixed rotation of unit vectors, cut into blocks that share the squared distance by size.

    Unit vectors of at least ``cosine`` are at most 2 - 2 cosine apart in squared
    distance. So in some block they are no further apart than that block's share.
    """

    def __init__(self, size: int, cosine: float):
        rotation, _ = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
        cuts = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)
        self.rotation = rotation
        self.slices = [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.shares = [(2 - 2 * cosine) * (s.stop - s.start) / size + _SLACK for s in self.slices]

    def cells(self, turned: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(block, role, vector number, cell): role 0 for a vector's own cell, 1 for each cell its range touches."""
        for block, (part, share) in enumerate(zip(self.slices, self.shares, strict=True)):
            axes, radius = turned[:, part][:, :GRID_AXES], np.sqrt(share)
            place = [np.floor((axes + move) / (CELL_RADII * radius)).astype(np.int64) for move in (0, -radius, radius)]
            code = 1 << np.arange(0, 20 * axes.shape[1], 20)
            yield block, 0, np.arange(len(turned)), place[0] @ code
            low, high = place[1], place[2]
            for step in product((0, 1), repeat=axes.shape[1]):
                there = np.flatnonzero((low + step <= high).all(axis=1))
                yield block, 1, there, (low[there] + step) @ code


def _units(batch: pa.Array) -> np.ndarray:
    rows = np.stack(batch.to_numpy(zero_copy_only=False)).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # the squares of very large or small numbers leave the range of doubles
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spread(cosine: float):
    """Sends each vector to the cells of its blocks."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sizes = np.array([len(v) for v in batch["embedding"]])
            for size in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == size)))
                spaces = Subspaces(int(size), cosine)
                for block, role, who, cell in spaces.cells(_units(own["embedding"]) @ spaces.rotation):
                    part = own.take(pa.array(who))
                    n = len(who)
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(np.full(n, size, np.int32)), pa.array(np.full(n, block, np.int32)),
                         pa.array(cell), pa.array(np.full(n, role, np.int32))],
                        names=[*part.schema.names, "size", "block", "cell", "role"])
    return batches


def _tile_links(cosine: float):
    """Links between the vectors at home in a tile and those whose range touches its cell."""
    def links(tile: pa.Table) -> pa.Table:
        role, block = tile["role"].to_numpy(), tile["block"][0].as_py()
        units, ids, copies = _units(tile["embedding"].combine_chunks()), tile["node"].to_numpy(), tile["copies"].to_numpy()
        spaces = Subspaces(units.shape[1], cosine)
        turned = units @ spaces.rotation
        home, asking = np.flatnonzero(role == 0), np.flatnonzero(role == 1)
        part = turned[:, spaces.slices[block]]
        squares = (part**2).sum(axis=1)
        counts, near = np.zeros(len(ids), dtype=np.int64), []
        for at in range(0, len(asking), 256):
            some = asking[at:at + 256]
            apart = squares[some][:, None] + squares[home] - 2 * part[some] @ part[home].T
            a, b = np.nonzero(apart <= spaces.shares[block] + _SLACK)
            for begin in range(0, len(a), 1 << 16):
                x, y = some[a[begin:begin + (1 << 16)]], home[b[begin:begin + (1 << 16)]]
                linked = (np.einsum("ij,ij->i", units[x], units[y]) >= cosine) & (ids[x] != ids[y])
                x, y = x[linked], y[linked]
                gaps = (turned[x] - turned[y])**2
                for s, share in list(zip(spaces.slices, spaces.shares, strict=True))[:block]:
                    new = gaps[:, s].sum(axis=1) > share  # else an earlier block has counted the pair
                    x, y, gaps = x[new], y[new], gaps[new]
                np.add.at(counts, x, copies[y])
                near.append(np.stack([x, y]))
        x, y = np.concatenate(near, axis=1) if near else np.zeros((2, 0), dtype=np.int64)
        root = ids.copy()  # the smallest id that links inside the tile lead to
        while True:
            low = np.minimum(root[x], root[y])
            if (low == root[x]).all() and (low == root[y]).all():
                break
            np.minimum.at(root, x, low)
            np.minimum.at(root, y, low)
        used = np.unique(np.concatenate([x, y]))
        return pa.table({"a": ids[used], "b": root[used], "links": counts[used]})
    return links


def near_vectors(vectors: DataFrame, cosine: float) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label): vec_id, n_links, component_id.

    Vectors of the same label are linked from ``cosine`` on, in double precision.
    ``n_links`` counts the other rows linked directly; ``component_id`` is the smallest
    vec_id reachable; different vectors under one id count as different rows. A vector without id or label, or that is null, empty, zero or
    has a null or non-finite component, is linked with nothing.

    Equal vectors are compared once, with their number. Each distinct one goes to
    its cell in every block and to the cells that its range in that block
    touches. Vectors that share a cell are compared in tiles of bounded size, block
    distance first and then exactly; a pair found in several blocks counts in the first one.
    """
    usable = F.expr("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0 AND forall(embedding, x -> "
                    "x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(embedding, x -> x <> 0)")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label",
                          F.coalesce(usable, F.lit(False)).alias("usable"))
    key = [F.xxhash64("label", "embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding", "label").alias("k2")]
    rows = rows.select("*", *key)
    classes = stored(rows.filter("usable").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")).withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    columns = ["node", "copies", "label", "embedding"]
    schema = classes.select(*columns, *[F.lit(0).alias(c) for c in ("size", "block")], F.lit(0).cast("long").alias("cell"),
                            F.lit(0).alias("role")).schema
    spread = stored(classes.select(*columns).mapInArrow(_spread(cosine), schema), "vector-cells")
    cell = ["label", "size", "block", "cell"]
    parts = (spread.groupBy(*cell).agg(*[F.ceil(F.count_if(F.col("role") == r) / TILE).cast("int").alias(f"parts{r}")
                                         for r in (0, 1)]).filter("parts0 > 0 AND parts1 > 0"))
    own = F.when(F.col("role") == 0, F.col("parts0")).otherwise(F.col("parts1"))
    other = F.when(F.col("role") == 0, F.col("parts1")).otherwise(F.col("parts0"))
    tiles = (spread.join(parts, cell).withColumn("mine", F.pmod(F.xxhash64("node"), own))
             .withColumn("theirs", F.explode(F.sequence(F.lit(0), other - 1)))
             .withColumn("tile0", F.when(F.col("role") == 0, F.col("mine")).otherwise(F.col("theirs")))
             .withColumn("tile1", F.when(F.col("role") == 0, F.col("theirs")).otherwise(F.col("mine"))))
    found = stored(tiles.groupBy(*cell, "tile0", "tile1").applyInArrow(_tile_links(cosine), "a long, b long, links long"),
                   "vector-links")

    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("a", "b"))
    nodes = stored(classes.select("k1", "k2", "node", "vec_id", "copies").join(counts, "node", "left").join(parts, "node", "left")
                   .withColumn("component", F.coalesce("component", "node")), "vector-nodes")
    first = nodes.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = stored(nodes.join(first, "component").select(
        "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "vector-components")
    linked = rows.filter("usable").select("vec_id", "k1", "k2").join(known, ["k1", "k2"]).select(
        "vec_id", "n_links", "component_id")
    return linked.unionByName(rows.filter("NOT usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
