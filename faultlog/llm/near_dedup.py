"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents with identical shingle sets are linked up front and deduplicated to one representative.
Documents that share a band form a bucket. The result is equivalent to verifying every pair in
every bucket, without enumerating those pairs:

1. Each member is verified against its bucket's pivot, the member with the minimum id. This takes
   linear work and connects large clusters of near duplicates.
2. A bucket whose non-pivot members still span multiple components is unresolved (``is_open``).
   Its documents are split into bounded-size blocks, and blocks that share an unresolved bucket
   are compared within a task, which returns only a spanning forest. Blocks from the same
   component are not compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlog.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_batches_by_size,
)
from faultlog.llm.frames import (
    select_id_and_bytes,
    repartition_small_input,
    materialize,
)
from faultlog.llm.sketches import (
    compute_band_keys,
    compute_sketches,
    compute_shingle_sets,
)
from faultlog.operators.components import connected_components, find_local_components
from faultlog.operators.lookup import splittable_aggregate
from faultlog.runtime.scratch import create_scratch_folder, scratch_scope

_BATCH_BYTES = 1 << 20
_COLUMNS_PER_BATCH = 4_096

# Fixed overhead added to each document's shingle count, to bound the documents per block.
_DOCUMENT_WEIGHT = 400


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their word shingles have a Jaccard similarity of at least ``min_percent``.

    With 40 bands of 6 values, a pair at exactly 80% has a 1 in 200,000 chance of sharing no band.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_size: int = 6

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_shingles: int = 300_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    A component's id is its minimum document id, and that document is the one kept. Words are split
    on ASCII whitespace, with A-Z lowercased. Matches are verified on the full sets of 64-bit
    shingle hashes, and the threshold is inclusive. ``block_shingles`` bounds task memory.

    Null or blank texts have no shingles and no matches; long texts are not truncated. Rows with a
    null id are never matched and always kept. Rows that share an id are treated as one document
    that can match on any of its texts, and each gets an output row. Other columns are ignored,
    and empty input produces empty output.
    """
    texts = select_id_and_bytes(docs)
    path = f"{create_scratch_folder(docs.sparkSession, 'components')}/rows"
    with scratch_scope():
        sketches = materialize(
            _compute_sketches(repartition_small_input(texts), similarity)
        )
        components = _find_components(texts, sketches, similarity, block_shingles)
        result = _with_component(sketches, components).select(
            "doc_id",
            "n_shingles",
            F.col("component").alias("component_id"),
            F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
        )
        return materialize(result, path)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns."""
    duplicates = (
        find_near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            shingle_sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
            sketches = compute_sketches(
                shingle_sets, similarity.bands * similarity.band_size
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": list(compute_band_keys(sketches, similarity.bands)),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _find_components(
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has at least one edge."""
    sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first_aggs = (F.first(name).alias(name) for name in ("n_shingles", "buckets"))
    unique_sets = materialize(
        sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), *first_aggs)
    )
    canonical_ids = unique_sets.select("digest", F.col("doc_id").alias("dst"))
    exact_edges = (
        sketches.join(canonical_ids, "digest")
        .selectExpr("doc_id AS src", "dst")
        .filter("src != dst")
    )

    members = unique_sets.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    id_bounds = F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    shared_buckets = (
        splittable_aggregate(members, ["bucket"], *id_bounds)
        .filter("pivot < last")
        .drop("last")
    )
    # Shared buckets and their documents grow with the corpus, so they are never broadcast.
    non_pivots = materialize(
        members.join(shared_buckets.hint("merge"), "bucket").filter("doc_id != pivot")
    )
    pairs = materialize(
        non_pivots.selectExpr("doc_id AS src", "pivot AS dst").distinct()
    )
    candidate_ids = pairs.select(
        F.explode(F.array("src", "dst")).alias("doc_id")
    ).distinct()
    texts = materialize(texts.join(candidate_ids.hint("merge"), "doc_id", "left_semi"))
    components = connected_components(
        materialize(
            exact_edges.union(_verify_candidate_pairs(pairs, texts, similarity))
        )
    )

    members = _with_component(non_pivots, components)
    is_unresolved = (F.min("component") < F.max("component")).alias("is_open")
    unresolved_buckets = splittable_aggregate(
        members, ["bucket"], is_unresolved
    ).filter("is_open")
    members = materialize(members.join(unresolved_buckets, "bucket", "left_semi"))
    if members.isEmpty():
        return components
    new_edges = materialize(_compare_blocks(members, texts, similarity, block_shingles))
    if new_edges.isEmpty():
        return components
    existing_edges = components.toDF("src", "dst").filter("src != dst")
    return connected_components(existing_edges.union(new_edges))


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (``src``, ``dst``) pairs whose full shingle sets meet the similarity threshold."""

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(
            split_batches_by_size(batches, _BATCH_BYTES), _BATCH_BYTES, "other"
        ):
            encoded = pa.concat_arrays(
                [batch["text"], batch["other"]]
            ).dictionary_encode()
            shingle_sets = compute_shingle_sets(
                encoded.dictionary, similarity.shingle_words
            )
            pair_indices = encoded.indices.to_numpy().reshape(2, -1)
            overlaps = [
                len(
                    np.intersect1d(shingle_sets[a], shingle_sets[b], assume_unique=True)
                )
                for a, b in pair_indices.T
            ]
            sizes = np.array([len(shingles) for shingles in shingle_sets])[pair_indices]
            yield batch.select(["src", "dst"]).filter(
                similarity.holds(np.array(overlaps), *sizes)
            )

    with_texts = pairs.join(texts.toDF("src", "text"), "src")
    with_texts = with_texts.join(texts.toDF("dst", "other"), "dst")
    return with_texts.mapInArrow(verify_batches, "src long, dst long")


def _compare_blocks(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return (``src``, ``dst``) edges between the components of documents in unresolved buckets."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = compute_shingle_sets(tile["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        component_ids = tile["component"].to_numpy()
        is_second = tile["is_second"].to_numpy()
        left_rows = np.flatnonzero(~is_second)
        right_rows = np.flatnonzero(is_second) if is_second.any() else left_rows
        overlaps = _intersection_sizes(shingle_sets, left_rows, right_rows)
        matches = np.nonzero(
            similarity.holds(overlaps, sizes[left_rows, None], sizes[right_rows])
        )
        src, dst = find_local_components(
            component_ids[left_rows[matches[0]]], component_ids[right_rows[matches[1]]]
        )
        return pa.table({"src": src, "dst": dst})

    assignments = materialize(_assign_tiles(members, block_shingles))
    tile_rows = assignments.join(texts.hint("merge"), "doc_id").drop("doc_id")
    return tile_rows.groupBy("host", "block", "party").applyInArrow(
        compare_tile, "src long, dst long"
    )


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return one row per document and comparison tile (``host``, ``block``, ``party``).

    When two groups (``family``) share a bucket, the one with more total weight is the ``host`` and
    the other is the probe side. A host's probe documents are hashed into block-sized partitions
    (``party``), so a large group is shuffled once for many small ones. Negative ``party`` values
    identify comparisons among the blocks of a single multi-component group.
    """

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def to_tile_rows(
        df: DataFrame,
        host_col: str,
        block: Column,
        partition: Column,
        is_second: Column,
    ) -> DataFrame:
        assignments = df.select(
            "doc_id", "component", host_col, block, partition, is_second
        )
        return assignments.toDF(
            "doc_id", "component", "host", "block", "party", "is_second"
        )

    blocks = materialize(_assign_blocks(members, block_shingles))
    bucket_groups = members.join(blocks, "doc_id").select(
        "bucket", "family", "total", "n_blocks"
    )
    bucket_groups = bucket_groups.distinct()
    group_pairs = materialize(
        bucket_groups.join(
            bucket_groups.toDF("bucket", "host", "host_total", "host_blocks"), "bucket"
        )
        .filter("total < host_total OR total = host_total AND family < host")
        .select("family", "total", "host", "host_blocks")
        .distinct()
    )
    n_partitions = F.ceil(F.sum("total") / block_shingles).alias("n_parties")
    partition_counts = splittable_aggregate(group_pairs, ["host"], n_partitions)

    block = F.col("block")
    other_block = F.col("other")
    host_docs = blocks.join(
        partition_counts.withColumnRenamed("host", "family"), "family"
    )
    probe_docs = blocks.join(
        group_pairs.drop("total").join(partition_counts, "host"), "family"
    )
    probe_partition = F.pmod(F.xxhash64("doc_id"), "n_parties")
    mixed_docs = blocks.filter("NOT family.is_pure").withColumn(
        "other", explode_range("n_blocks")
    )
    self_join_partition = -1 - F.greatest(block, other_block)
    return (
        to_tile_rows(
            host_docs, "family", block, explode_range("n_parties"), F.lit(False)
        )
        .union(
            to_tile_rows(
                probe_docs,
                "host",
                explode_range("host_blocks"),
                probe_partition,
                F.lit(True),
            )
        )
        .union(
            to_tile_rows(
                mixed_docs,
                "family",
                F.least(block, other_block),
                self_join_partition,
                block > other_block,
            )
        )
    )


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each document to a group (``family``) and hash it into one of the group's blocks.

    A group's ``total`` weight determines its ``n_blocks``. A component larger than one block forms
    its own group (``is_pure``). Smaller components are grouped by the minimum pivot of their
    buckets, which co-locates those that need to be compared.
    """
    documents = members.groupBy("doc_id", "component").agg(
        (F.max("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
        F.min("pivot").alias("home"),
    )
    exceeds_block = F.sum("weight") > block_shingles
    group_id = F.when(exceeds_block, F.min("component")).otherwise(F.min("home"))
    group_key = F.struct(exceeds_block.alias("is_pure"), group_id.alias("name")).alias(
        "family"
    )
    components = materialize(
        documents.groupBy("component").agg(group_key, F.sum("weight").alias("own"))
    )
    group_weights = splittable_aggregate(
        components, ["family"], F.sum("own").alias("total")
    )
    with_groups = documents.join(components.join(group_weights, "family"), "component")
    n_blocks = F.ceil(F.col("total") / block_shingles)
    return with_groups.select("doc_id", "component", "family", "total").withColumns(
        {"n_blocks": n_blocks, "block": F.pmod(F.xxhash64("doc_id"), n_blocks)}
    )


def _intersection_sizes(
    shingle_sets: list[np.ndarray], left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each left set with each right set other than itself."""
    rows = offsets_to_parent_indices(
        lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    )
    _, columns, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_common = counts > 1
    for side in (left_rows, right_rows):
        is_common &= (
            np.bincount(columns[np.isin(rows, side)], minlength=len(counts)) > 0
        )
    entry_mask = is_common[columns]
    rows = rows[entry_mask]
    columns = np.cumsum(is_common)[columns[entry_mask]] - 1

    overlaps = np.zeros((len(left_rows), len(right_rows)), np.int64)
    n_common = is_common.sum()
    for start in range(0, n_common, _COLUMNS_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _COLUMNS_PER_BATCH)
        incidence = np.zeros(
            (len(shingle_sets), min(_COLUMNS_PER_BATCH, n_common - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlaps += (incidence[left_rows] @ incidence[right_rows].T).astype(np.int64)
    return overlaps
