"""Near-duplicate embeddings through a pivot-permutation index.

Each vector is described by its nearest reference points (pivots), nearest
first. Vectors that lie close together share most of them. An inverted list
holds the vectors described by one pivot; two vectors of a list that share
enough pivots are verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.batches import partition_table, slices, stored
from churnscope.llm.components import connected_components, merge, shared_out

LEAST_COSINE = 0.93
NEAREST = 8
LEAST_SHARED = 2
# Pivots are sampled vectors: two for each root of the row count within these
# bounds, so lists and pivots grow alike.
PIVOTS = (256, 16_384)
LIST_ROWS = 2000


def _vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes; NULL for those that can link with nothing."""
    for part in slices(batches, 4096):
        rows = []
        for values in part.column("embedding"):
            values = values.values
            if values is None or not len(values) or values.null_count:
                rows.append(None)
                continue
            vector = values.to_numpy(zero_copy_only=False) + 0.0
            rows.append(vector.tobytes() if np.isfinite(vector).all() and vector.any() else None)
        columns = [part.column("vec_id"), part.column("label"), pa.array(rows, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "vector"])


def unit_rows(vectors: list[bytes], kind: str) -> np.ndarray:
    """Vectors of one size as rows of length one, in double precision."""
    rows = np.frombuffer(b"".join(vectors), kind).reshape(len(vectors), -1).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # or tiny and huge values leave the range
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def spread(points: np.ndarray, least: float) -> np.ndarray:
    """``points`` without those within twice the link angle of one before.

    Many pivots inside one dense group would part its members at random.
    """
    kept = np.zeros_like(points)
    count = 0
    for point in points:
        if not count or (kept[:count] @ point).max() < 2 * least * least - 1:
            kept[count] = point
            count += 1
    return kept[:count]


class Pivots:
    """Reference points for each vector size (in bytes) of the sample."""

    def __init__(self, sample: list[bytes], kind: str, least: float):
        self.kind, self.points = kind, {}
        by_size: dict[int, list[bytes]] = {}
        for vector in sample:
            by_size.setdefault(len(vector), []).append(vector)
        for size, vectors in by_size.items():
            points = spread(unit_rows(vectors, kind), least)
            if len(points) >= 4 * NEAREST:
                self.points[size] = points

    def nearest(self, vectors: list[bytes]) -> np.ndarray:
        """The pivots of each vector, nearest first. All vectors have one size."""
        rows = unit_rows(vectors, self.kind)
        points = self.points.get(len(vectors[0]))
        if points is None:  # the sample has too few that differ: random directions do
            points = np.random.default_rng(1).normal(size=(PIVOTS[0], rows.shape[1]))
            points /= np.sqrt((points * points).sum(axis=1, keepdims=True))
        return np.argsort(-(rows @ points.T), axis=1, kind="stable")[:, :NEAREST].astype(np.int32)


def _described(pivots: Pivots):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 1024):
            vectors = part.column("vector").to_pylist()
            nearest = np.zeros((len(vectors), NEAREST), np.int32)
            sizes = np.array([len(v) for v in vectors])
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                nearest[at] = pivots.nearest([vectors[i] for i in at])
            described = pa.array(nearest.tolist(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*part.columns, described], [*part.schema.names, "pivots"])

    return run


def _links(kind: str, least: float):
    """Count each vector's links in the lists of a partition, and connect the linked."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = partition_table(batches)
        if table is None:
            return
        table = table.sort_by("bucket")
        ids, copies, pivot, bucket, own, apart = (
            table.column(n).to_numpy() for n in ("first_id", "copies", "pivot", "bucket", "own", "apart")
        )
        described = np.array(table.column("pivots").to_pylist(), np.int32)
        vectors = table.column("vector").to_pylist()
        sizes = np.array([len(v) for v in vectors])
        rows = np.zeros((len(vectors), sizes.max() // np.dtype(kind).itemsize))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            rows[at, : size // np.dtype(kind).itemsize] = unit_rows([vectors[i] for i in at], kind)

        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        at, step = root[:-1], 1
        while len(at):
            at = at[at + step < len(ids)]
            at = at[bucket[at] == bucket[at + step]]
            for a in np.array_split(at, len(at) // 20_000 + 1):
                # Of a pair of list slices, only pairs across them count here.
                a = a[(own[a] != own[a + step]) | ~apart[a]]
                b = a + step
                shared = (described[a][:, :, None] == described[b][:, None, :]).any(axis=2)
                first = np.where(shared, described[a], np.iinfo(np.int32).max).min(axis=1)
                # A pair meets in the list of each shared pivot; the first one takes it.
                fits = (shared.sum(axis=1) >= LEAST_SHARED) & (first == pivot[a])
                a, b = a[fits], b[fits]
                near = (sizes[a] == sizes[b]) & ((rows[a] * rows[b]).sum(axis=1) >= least)
                a, b = a[near], b[near]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                root = merge(root, a, b)
            step += 1
        linked = np.flatnonzero(links)
        columns = [pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[root[linked]])]
        yield pa.RecordBatch.from_arrays(columns, ["id", "links", "root"])

    return run


def near_vectors(embeddings: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least``.

    Reads ``vec_id``, ``label`` and ``embedding``. Returns a row per vector:
    ``vec_id``, ``n_links`` (vectors linked directly), ``component_id`` (the
    smallest ``vec_id`` reachable by links) and ``kept`` (it is that one).
    Equal vectors are linked and travel as one. Vectors link with nothing if
    they are NULL, empty or zero, hold NULL or non-finite components, have no
    label or no id, or differ in size. The index is approximate: close pairs
    that share fewer than two of their eight nearest pivots are missed, which
    random directions do about once in a thousand.
    """
    kind = "<f8" if "double" in embeddings.schema["embedding"].dataType.simpleString() else "<f4"
    label = embeddings.schema["label"].dataType.simpleString()
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    rows = stored(rows.mapInArrow(_vectors, f"vec_id long, label {label}, vector binary"))
    valid = rows.where("vector IS NOT NULL AND label IS NOT NULL AND vec_id IS NOT NULL")
    distinct = valid.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = stored(distinct)

    count = int(min(PIVOTS[1], max(PIVOTS[0], 2 * distinct.count() ** 0.5)))
    sample = distinct.orderBy(F.xxhash64("first_id"), "first_id").limit(count).select("vector").collect()
    schema = f"label {label}, vector binary, first_id long, copies long, pivots array<int>"
    listed = distinct.mapInArrow(_described(Pivots([r["vector"] for r in sample], kind, least)), schema)
    # The first shared pivot, by number, cannot be among the last of either vector.
    leading = F.slice(F.array_sort("pivots"), 1, NEAREST - LEAST_SHARED + 1)
    listed = shared_out(listed.withColumn("pivot", F.explode(leading)), ["label", "pivot"], "first_id", LIST_ROWS)
    listed = listed.withColumns({"bucket": F.xxhash64("label", "pivot", "low", "high"), "apart": F.col("low") != F.col("high")})
    listed = listed.select("first_id", "copies", "vector", "pivots", "pivot", "bucket", "own", "apart")
    found = stored(listed.repartition("bucket").mapInArrow(_links(kind, least), "id long, links long, root long"))

    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    smallest = stored(roots.groupBy("root").agg(F.min("id").alias("component_id")))
    roots = stored(roots.join(smallest, "root").select("id", "component_id"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = distinct.join(counts, distinct["first_id"] == counts["id"], "left").drop("id")
    groups = groups.join(roots, groups["first_id"] == roots["id"], "left").select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first_id").alias("component_id"),
    )
    # Rows that link with nothing find no group: they lack a vector, a label or an id.
    result = rows.join(stored(groups), ["label", "vector"], "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return result.select(
        "vec_id",
        F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
