"""Group near-duplicate embeddings with the same label using an inverted multi-index.

Each vector is assigned to one primary cell and probes its nearest cells, where it is compared by
exact cosine similarity with the vectors assigned to them. There are therefore no false positives,
and the number of probes controls recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    avg,
    ceil,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    floor,
    forall,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wardlight.llm import components
from wardlight.llm.arrays import to_list_array, from_list_array
from wardlight.llm.multi_index import (
    MultiIndex,
    is_candidate_pair,
    normalize_rows,
    probes_primary_cell,
)
from wardlight.llm.runtime import Batches, Store, map_batches, materialize, workspace

_MIN_CODES, _MAX_CODES = 4, 4096
_CELL_KEY = ["space", "cell"]
_BATCH_ROWS = 128


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and unit vectors for each distinct embedding dimension."""
    offsets, values = from_list_array(embeddings)
    for dim in set(np.diff(offsets).tolist()):
        indices = np.flatnonzero(np.diff(offsets) == dim)
        yield indices, normalize_rows(values[offsets[indices, None] + np.arange(dim)])


class _Vectors(NamedTuple):
    """Unit vectors of equal dimension. Only vectors in the same space (label) can be linked."""

    nodes: np.ndarray
    spaces: np.ndarray
    units: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> Iterator["_Vectors"]:
        for indices, unit_vectors in _group_by_dimension(rows["embedding"]):
            yield cls(
                rows["node"].to_numpy()[indices],
                rows["space"].to_numpy()[indices],
                unit_vectors,
            )


def _find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple]:
    """Yield batches of index pairs of unit vectors with cosine similarity >= ``threshold``."""
    for start in range(0, len(left), _BATCH_ROWS):
        rows, columns = np.nonzero(
            left[start : start + _BATCH_ROWS] @ right.T >= threshold
        )
        yield rows + start, columns


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return is_valid.eqNullSafe(True)


@dataclass(frozen=True)
class EmbeddingDedup:
    """Link vectors with the same label whose cosine similarity is at least ``threshold``.

    The codebooks are trained on at most ``sample_rows`` vectors and sized for about ``cell_rows``
    vectors per cell. The probe count is increased until ``target_recall`` is met both on synthetic
    pairs exactly at the threshold and on ``recall_queries`` sampled vectors checked by brute force
    against all rows. Each task compares about ``tile_rows`` probing vectors with the same number
    of indexed vectors.
    """

    threshold: float = 0.93
    target_recall: float = 0.97
    sample_rows: int = 20_000
    recall_queries: int = 1000
    cell_rows: int = 512
    tile_rows: int = 512

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Assign each row (vec_id, embedding, label) to a near-duplicate group.

        Returns vec_id, n_links, component_id, kept and recall. ``component_id`` is the smallest
        vec_id in the row's connected component, and rows with that id are marked as kept. Rows with
        a null label are never linked, nor are vectors that are null, empty, all zero or contain a
        null or non-finite value. Vectors of different dimensions are never linked to each other.
        Rows with a null or duplicate id are processed like any other. ``recall`` is the fraction of
        the sampled queries' true links that are found, or null if they have none. Extra columns are
        ignored, and empty input produces empty output.
        """
        dedup_cols = ["label", "embedding"]
        digest = struct(
            xxhash64(*dedup_cols).alias("a"), xxhash64(*dedup_cols[::-1]).alias("b")
        )
        valid_vectors = vectors.filter(_is_valid_embedding()).select(
            "vec_id", *dedup_cols, digest.alias("digest")
        )
        singleton_cols = lit(0).cast("long").alias("n_links"), col("vec_id").alias(
            "leader"
        )
        result = vectors.filter(~_is_valid_embedding()).select(
            "vec_id", *singleton_cols
        )
        recall = None
        with workspace(vectors.sparkSession) as store:
            unique_vectors = valid_vectors.groupBy("digest").agg(
                first(xxhash64("label", size("embedding"))).alias("space"),
                first("embedding").alias("embedding"),
                count("*").alias("copies"),
                F.min("vec_id").alias("leader"),
            )
            unique_vectors = store(
                unique_vectors.withColumn("node", monotonically_increasing_id())
            )
            if num_vectors := unique_vectors.count():
                index, num_probes, recall = self._calibrated_index(
                    unique_vectors, num_vectors
                )
                links = store(self._links(unique_vectors, index, num_probes, store))
                nodes = components.with_link_counts(
                    unique_vectors.drop("embedding"), links
                )
                roots = components.connected_components(links, store)
                linked = valid_vectors.join(
                    components.with_leaders(nodes, roots, store), "digest"
                )
                result = result.union(linked.select(*result.columns))
            return materialize(
                result.select(
                    "vec_id",
                    "n_links",
                    col("leader").cast("long").alias("component_id"),
                    col("vec_id").eqNullSafe(col("leader")).alias("kept"),
                    lit(recall).cast("double").alias("recall"),
                )
            )

    def _calibrated_index(
        self, vectors: DataFrame, num_vectors: int
    ) -> tuple[Broadcast, int, float | None]:
        downsampled = vectors.filter(
            pmod("digest.a", lit(max(num_vectors // self.sample_rows, 1))) == 0
        )
        sample = downsampled.orderBy("digest").limit(self.sample_rows).toArrow()
        _, unit_vectors = max(
            _group_by_dimension(sample["embedding"]), key=lambda group: len(group[0])
        )
        num_codes = min(
            max(math.isqrt(num_vectors // self.cell_rows), _MIN_CODES), _MAX_CODES
        )
        index = MultiIndex.fit(unit_vectors, num_codes)
        calibration_vectors = np.resize(
            unit_vectors, (self.recall_queries, unit_vectors.shape[1])
        )
        num_probes = index.visits_for(
            calibration_vectors, self.threshold, self.target_recall
        )
        sc = vectors.sparkSession.sparkContext
        queries = sample.take(np.arange(min(len(sample), self.recall_queries)))
        broadcast_index = sc.broadcast(index)
        queries = sc.broadcast(queries)
        while True:
            recall = self._measure_recall(vectors, queries, broadcast_index, num_probes)
            if (
                recall is None
                or recall >= self.target_recall
                or num_probes == index.cells
            ):
                return broadcast_index, num_probes, recall
            num_probes = min(2 * num_probes, index.cells)

    def _measure_recall(
        self, vectors: DataFrame, queries: Broadcast, index: Broadcast, num_probes: int
    ) -> float | None:
        """Compare queries with all vectors; return the lower of micro- and macro-averaged recall."""

        def compare_partition(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                for query_vectors, corpus_vectors in product(
                    _Vectors.of(queries.value), _Vectors.of(batch)
                ):
                    if query_vectors.units.shape[1] == corpus_vectors.units.shape[1]:
                        yield self._count_found(
                            query_vectors, corpus_vectors, index.value, num_probes
                        )

        corpus = vectors.select("node", "space", "embedding")
        counts_by_query = (
            map_batches(corpus, compare_partition, "node long, links long, found long")
            .groupBy("node")
            .agg(F.sum("links").alias("links"), F.sum("found").alias("found"))
        )
        recalls = F.sum("found") / F.sum("links"), avg(col("found") / col("links"))
        return counts_by_query.agg(least(*recalls)).first()[0]

    def _count_found(
        self, queries: _Vectors, corpus: _Vectors, index: MultiIndex, num_probes: int
    ) -> dict:
        """Count true and retrieved links for each query that has a true link in ``corpus``."""
        link_counts, found_counts = np.zeros((2, len(queries.nodes)), np.int64)
        query_cells = index.nearest_cells(queries.units, num_probes)
        for match_idx, query_idx in _find_similar_pairs(
            corpus.units, queries.units, self.threshold
        ):
            is_link = corpus.spaces[match_idx] == queries.spaces[query_idx]
            is_link &= corpus.nodes[match_idx] != queries.nodes[query_idx]
            (neighbours, match_idx), query_idx = (
                np.unique(match_idx[is_link], return_inverse=True),
                query_idx[is_link],
            )
            cells = index.nearest_cells(corpus.units[neighbours], num_probes)[match_idx]
            np.add.at(link_counts, query_idx, 1)
            np.add.at(
                found_counts,
                query_idx[is_candidate_pair(cells, query_cells[query_idx])],
                1,
            )
        has_links = link_counts > 0
        return {
            "node": queries.nodes[has_links],
            "links": link_counts[has_links],
            "found": found_counts[has_links],
        }

    def _links(
        self, vectors: DataFrame, index: Broadcast, num_probes: int, store: Store
    ) -> DataFrame:
        """Compare the vectors probing each cell, including its own, with its own vectors, in tiles."""

        def nearest_cells(embeddings: pa.Array) -> pa.Array:
            cells = np.empty((len(embeddings), num_probes), np.int32)
            for indices, unit_vectors in _group_by_dimension(embeddings):
                cells[indices] = index.value.nearest_cells(unit_vectors, num_probes)
            return to_list_array(np.arange(len(cells) + 1) * num_probes, cells.ravel())

        cells = arrow_udf(nearest_cells, "array<int>")("embedding").alias("cells")
        vectors_with_cells = store(
            vectors.select("space", "node", "copies", "embedding", cells)
        )
        probes = vectors_with_cells.withColumn("cell", explode("cells"))
        is_primary_cell = col("cell") == col("cells")[0]
        cell_sizes = probes.groupBy(*_CELL_KEY).agg(
            count("*").alias("visitors"), count_if(is_primary_cell).alias("residents")
        )
        cell_sizes = store(
            cell_sizes.filter((col("residents") > 0) & (col("visitors") > 1))
        )
        height, width = (
            ceil(col(name) / self.tile_rows) for name in ("visitors", "residents")
        )
        grid_row = pmod(xxhash64("node"), height)
        grid_col = pmod(xxhash64("node"), width)
        probe_tiles = sequence(grid_row * width, grid_row * width + width - 1)
        indexed_tiles = when(
            is_primary_cell, sequence(grid_col, height * width - 1, width)
        )
        tiles = array_union(probe_tiles, indexed_tiles.otherwise(array()))
        is_probe = (floor(col("tile") / width) == grid_row).alias("visiting")
        is_indexed = (is_primary_cell & (col("tile") % width == grid_col)).alias(
            "residing"
        )
        return (
            probes.join(cell_sizes, _CELL_KEY)
            .withColumn("tile", explode(tiles))
            .select(*probes.columns, "tile", is_probe, is_indexed)
            .groupBy(*_CELL_KEY, "tile")
            .applyInArrow(lambda tile: self._verify(tile), components.LINK_SCHEMA)
        )

    def _verify(self, tile: pa.Table) -> pa.Table:
        """Return a tile's links. A pair found both ways counts only where its smaller node probes."""
        tile = tile.sort_by("node")
        ((_, unit_vectors),) = _group_by_dimension(tile["embedding"])
        nodes = tile["node"].to_numpy()
        cells = from_list_array(tile["cells"])[1].reshape(len(tile), -1)
        probe_rows, indexed_rows = (
            np.flatnonzero(tile[name]) for name in ("visiting", "residing")
        )
        pairs = [np.zeros((2, 0), np.int64)]
        for rows, columns in _find_similar_pairs(
            unit_vectors[probe_rows], unit_vectors[indexed_rows], self.threshold
        ):
            probe_idx = probe_rows[rows]
            match_idx = indexed_rows[columns]
            keep = (nodes[probe_idx] < nodes[match_idx]) | ~probes_primary_cell(
                cells[match_idx], cells[probe_idx, :1]
            )
            pairs.append(np.stack([probe_idx[keep], match_idx[keep]]))
        return components.summarize_links(
            nodes, tile["copies"].to_numpy(), *np.hstack(pairs)
        )
