"""Find near-duplicate embeddings, using binary codes to select pairs for an exact cosine check.

Exact duplicates are collapsed into one weighted vector. Each vector is assigned to one home cell of
an index and probes the nearest few. Large cells are split into tiles, which bounds the vectors per
task however dense the data is. A tile returns link counts and a spanning forest, never its pairs.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aggregate
from riskloom.llm import binary_codes
from riskloom.llm.cells import CellIndex, fit_cell_index
from riskloom.llm.components import (
    connected_components,
    local_connected_components,
    with_root,
)
from riskloom.llm.frames import annotate, join_aggregate
from riskloom.llm.ragged import Ragged
from riskloom.runtime import collect_bounded, materialize

COSINE_THRESHOLD = 0.93

# The index is tuned to this recall for pairs at the threshold; recall is higher for closer pairs.
TARGET_RECALL = 0.995
# Maximum scalar values in the training sample for each vector length. All vectors are indexed.
SAMPLE_VALUES = 1 << 21
VECTORS_PER_CELL = 512

VECTORS_PER_TILE = 2_048
MAX_DIMENSIONS = 64

_QUERIES_PER_BATCH = 256
_VALUES_PER_BATCH = 1 << 18
_CELL_KEYS = ["label", "dimension", "cell"]


class _VectorIndex(NamedTuple):
    """The rotation matrix and cell index for vectors of one length."""

    rotation: np.ndarray
    index: CellIndex


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _fit_vector_indexes(
    vectors: DataFrame, threshold: float, vectors_per_cell: int
) -> dict[int, _VectorIndex]:
    label_counts = aggregate(vectors, ["dimension", "label"], "count(*) AS n")
    max_counts = aggregate(label_counts, ["dimension"], "max(n) AS n")
    spaces = {}
    for dimension, n in collect_bounded(
        max_counts, MAX_DIMENSIONS, "lengths of vectors"
    ):
        hash_ordered = vectors.where(f"dimension = {dimension}").orderBy(
            F.xxhash64("node"), "node"
        )
        sample = (
            hash_ordered.limit(max(1, SAMPLE_VALUES // max(dimension, 64)))
            .select("vector")
            .toArrow()
        )
        rotation = binary_codes.random_rotation(dimension)
        rotated = binary_codes.l2_normalize(_to_matrix(sample["vector"])) @ rotation
        spaces[dimension] = _VectorIndex(
            rotation,
            fit_cell_index(rotated, n / vectors_per_cell, threshold, TARGET_RECALL),
        )
    return spaces


def _index(
    spaces: dict[int, _VectorIndex], chunks: Iterator[pa.Array]
) -> Iterator[list]:
    for vectors in map(Ragged.of_lists, chunks):
        order, parts = np.argsort(vectors.sizes, kind="stable"), []
        for dimension in np.unique(vectors.sizes).tolist():
            values = vectors.take(np.flatnonzero(vectors.sizes == dimension)).values
            rotation, index = spaces[dimension]
            rotated = (
                binary_codes.l2_normalize(values.reshape(-1, dimension)) @ rotation
            )
            codes, factors = binary_codes.encode(rotated)
            probes = Ragged.of_rows(index.probes(rotated)).to_lists()
            parts.append((Ragged.of_rows(codes).to_binary(), pa.array(factors), probes))
        yield [
            pa.concat_arrays(column).take(np.argsort(order)) for column in zip(*parts)
        ]


def _build_tiles(indexed: DataFrame, vectors_per_tile: int) -> DataFrame:
    """Replicate each cell's members across its query blocks, and its queries across member blocks.

    Members are the vectors assigned to the cell; queries are the vectors that probe it.
    """
    probes = indexed.selectExpr("*", "probes[0] AS home", "explode(probes) AS cell")
    block_counts = aggregate(
        probes,
        _CELL_KEYS,
        f"ceil(count_if(cell = home) / {vectors_per_tile}) AS n_down",
        f"ceil(count(*) / {vectors_per_tile}) AS n_across",
        "count(*) AS n",
    )
    joined = join_aggregate(
        probes, block_counts.where("n_down > 0 AND n > 1"), _CELL_KEYS
    )
    query_struct = (
        "struct(false AS resides, i AS down, pmod(xxhash64(node), n_across) AS across)"
    )
    member_struct = (
        "struct(true AS resides, pmod(xxhash64(node), n_down) AS down, i AS across)"
    )
    tile_assignments = f"""inline(concat(
        transform(sequence(0L, n_down - 1), i -> {query_struct}),
        IF(cell = home, transform(sequence(0L, n_across - 1), i -> {member_struct}), array())))"""
    return joined.selectExpr(
        "* EXCEPT (n_down, n_across, n)", tile_assignments
    ).withColumn("probes", F.expr("IF(resides, probes, NULL)"))


def _exact_cosines(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    step = _VALUES_PER_BATCH // vectors.shape[1] + 1
    dot_products = np.empty(len(left))
    for batch in (slice(start, start + step) for start in range(0, len(left), step)):
        dot_products[batch] = np.einsum(
            "ij,ij->i", vectors[left[batch]], vectors[right[batch]]
        )
    return dot_products / np.sqrt(squared_norms[left] * squared_norms[right])


def _find_candidate_pairs(
    tile: pa.Table, rotated: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield member and query row indices of this tile's own pairs that pass the code filter."""
    node, home, is_member = (
        tile[name].to_numpy() for name in ("node", "home", "resides")
    )
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    if not len(members):
        return
    member_rows = tile.take(members)
    codes = Ragged.of_bytes(member_rows["code"].combine_chunks()).values.reshape(
        len(member_rows), -1
    )
    factors = member_rows["factor"].to_numpy()
    probes = _to_matrix(member_rows["probes"])
    estimators = binary_codes.build_estimators(codes, factors)
    min_estimates = threshold - binary_codes.error_bounds(
        factors, rotated.shape[1], threshold
    )
    for batch in np.array_split(queries, 1 + len(queries) // _QUERIES_PER_BATCH):
        member_idx, query_idx = np.nonzero(
            estimators @ rotated[batch].T >= min_estimates[:, None]
        )
        left = members[member_idx]
        right = batch[query_idx]
        # If two vectors probe each other's home cells, compare them only in the lower-numbered one.
        keep = np.where(home[left] == home[right], node[left] < node[right], True)
        lower = np.flatnonzero(home[right] < home[left])
        keep[lower] = (probes[member_idx[lower]] != home[right[lower], None]).all(
            axis=1
        )
        keep &= node[left] != node[right]
        yield left[keep], right[keep]


def _find_tile_components(
    spaces: dict[int, _VectorIndex], threshold: float, tile: pa.Table
) -> pa.Table:
    tile = tile.sort_by("node")
    vectors = binary_codes.rescale_vectors(_to_matrix(tile["vector"]))
    weight = tile["weight"].to_numpy()
    rotated = binary_codes.l2_normalize(vectors) @ spaces[vectors.shape[1]].rotation
    nodes, node_idx = np.unique(tile["node"].to_numpy(), return_inverse=True)
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in _find_candidate_pairs(
        tile, rotated.astype(np.float32), threshold
    ):
        is_similar = _exact_cosines(vectors, left, right) >= threshold
        left, right = left[is_similar], right[is_similar]
        np.add.at(n_links, node_idx[left], weight[right])
        np.add.at(n_links, node_idx[right], weight[left])
        roots = local_connected_components(
            len(nodes), roots[node_idx[left]], roots[node_idx[right]]
        )[roots]
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep labelled rows with a finite, non-zero vector and add a 128-bit vector fingerprint."""
    is_float32 = df.schema["vector"].dataType.simpleString() == "array<float>"
    typed_df = (
        df
        if is_float32
        else df.withColumn("vector", F.col("vector").cast("array<double>"))
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = typed_df.where(
        f"label IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_df.selectExpr(
        "*", "xxhash64(vector) AS hash_1", "xxhash64(1, vector) AS hash_2"
    )


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    vectors_per_cell: int = VECTORS_PER_CELL,
    vectors_per_tile: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` (true for component roots) per ``vec_id``.

    Two rows are linked if they share a ``label`` and the double-precision cosine similarity of
    their ``embedding`` is at least ``threshold``. There are no false positives, and exact
    duplicates are always linked. Rows are never linked if the label is null, if the vector is null,
    empty, all zero or has a null or non-finite element, or if their vector lengths differ. Rows
    with a null id are dropped, and duplicate rows count once. Link counts are summed for an id with
    multiple vectors. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The cosine threshold must be above 0 and at most 1.")
    df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding AS vector"
    )
    df = df.where("vec_id IS NOT NULL")
    dedup_keys = ["label", "hash_1", "hash_2"]
    valid_df = _select_valid_vectors(df)
    ids = materialize(valid_df.select("vec_id", *dedup_keys).distinct())
    deduplicated = materialize(
        aggregate(ids, dedup_keys, "min(vec_id) AS node", "count(*) AS weight")
    )
    vectors = valid_df.drop("vec_id").distinct().join(deduplicated, dedup_keys)
    vectors = materialize(
        vectors.selectExpr(
            "node", "weight", "label", "size(vector) AS dimension", "vector"
        )
    )

    spaces = _fit_vector_indexes(vectors, threshold, vectors_per_cell)
    index_schema = "code binary, factor float, probes array<int>"
    indexed = materialize(
        annotate(vectors, F.col("vector"), partial(_index, spaces), index_schema)
    )
    tiles = _build_tiles(indexed, vectors_per_tile).groupBy(
        *_CELL_KEYS, "down", "across"
    )
    component_schema = "node long, n_links long, root long"
    tile_components = materialize(
        tiles.applyInArrow(
            lambda tile: _find_tile_components(spaces, threshold, tile),
            component_schema,
        )
    )

    members = ids.join(deduplicated, dedup_keys).select("vec_id", "node", "weight")
    roots = connected_components(
        tile_components.select("node", "root").union(members.drop("weight"))
    )
    near_duplicate_counts = aggregate(
        tile_components, ["node"], "sum(n_links) AS n_outside"
    )
    link_counts = members.join(near_duplicate_counts, "node", "left").selectExpr(
        "vec_id", "weight - 1 + coalesce(n_outside, 0) AS n"
    )
    zero_counts = df.selectExpr("vec_id", "0L AS n")
    totals = aggregate(link_counts.union(zero_counts), ["vec_id"], "sum(n) AS n_links")
    clustered = with_root(totals, roots, "vec_id", "component_id")
    return clustered.selectExpr("*", "vec_id = component_id AS kept")
