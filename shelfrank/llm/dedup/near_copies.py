"""Group near-duplicate documents using MinHash LSH.

1. Compute each document's band keys and odd sketch in a single pass. Deduplicate documents with
   identical shingle sets before continuing.
2. In buckets with multiple documents, use the sketches to pick two candidates per document.
   Verifying only these pairs connects nearly every group, regardless of size, at linear cost.
3. Search buckets that still contain multiple components exhaustively, in tiles, so no edge is missed:
   each document outside a bucket's main component is screened against all members of the bucket.

Every edge is verified against the full shingle sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfrank.llm.dedup import sketches, tiles
from shelfrank.llm.dedup.sketches import SimilarityConfig
from shelfrank.llm.tables import (
    ROW_KEY,
    select_one_per_key,
    stored,
    text_key,
    select_texts,
    exclude_by_row_key,
)
from shelfrank.llm.text.ragged import (
    SMALL_CHUNK_BYTES,
    RaggedArray,
    matrix_to_binary,
    rechunk_batches,
)
from shelfrank.operators.groups import connected_components
from shelfrank.operators.joins import lookup

# Buckets are split into blocks of about this many documents, or fewer for long documents. A tile holds two blocks.
# Within these bounds, blocks are sized so that each task gets many of them, which reduces task skew.
BLOCK_DOCUMENTS = 1024
_SMALLEST_BLOCK = 128
_BLOCKS_PER_TASK = 8
_SHINGLES_PER_DOCUMENT = 1024

_FINGERPRINT = ("fingerprint_low", "fingerprint_high")
_SUMMARY = (
    "doc_id bigint, text_key bigint, n_shingles bigint, fingerprint_low bigint, fingerprint_high bigint,"
    " sketch binary, bands array<bigint>"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return the row key, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ID in the row's connected component of near-duplicates, and the
    row with that ID is kept. Text that is null or has no words has no shingles and matches nothing.
    Rows that share an ID form one node with the edges of all their texts. Rows with a null ID are
    excluded from matching: they get a null component and are kept. ``block`` only affects the query plan.
    """
    signatures = stored(_compute_signatures(docs, likeness))
    eligible = signatures.where(isnotnull("doc_id") & (col("n_shingles") > 0))
    representative = F.min(struct(*ROW_KEY, "n_shingles", "sketch", "bands")).alias(
        "first"
    )
    unique_docs = eligible.groupBy(*_FINGERPRINT).agg(
        representative, count("*").alias("copies")
    )
    unique_docs = stored(unique_docs.select(*_FINGERPRINT, "copies", "first.*"))
    duplicated = unique_docs.where(col("copies") > 1).select(
        *_FINGERPRINT, col("doc_id").alias("other")
    )
    exact_edges = lookup(
        eligible, duplicated, _FINGERPRINT, at_most=duplicated.count()
    ).select("doc_id", "other")

    members = stored(_find_bucket_collisions(unique_docs))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = min(
        block,
        max(_SMALLEST_BLOCK, members.count() // (n_partitions * _BLOCKS_PER_TASK)),
    )
    members = members.withColumn(
        "blocks", _block_count(col("bucket_weight"), block)
    ).drop("bucket_weight")
    texts = stored(_get_member_texts(docs, members))

    def verify(candidates: DataFrame) -> DataFrame:
        return tiles.verify_candidates(candidates.join(texts, list(ROW_KEY)), likeness)

    first_pass_labels = _label_components(
        verify(_likely_pairs(members, likeness)).union(exact_edges)
    )
    pending_tiles = _build_pending_tiles(
        _relabel_components(
            members.withColumn("component", col("doc_id")), first_pass_labels
        ),
        block,
    )
    second_pass_labels = _label_components(
        verify(tiles.screen_candidates(pending_tiles, likeness))
    )

    nodes = signatures.select(*ROW_KEY, "n_shingles", col("doc_id").alias("component"))
    nodes = stored(
        _relabel_components(
            _relabel_components(nodes, first_pass_labels), second_pass_labels
        )
    )
    component_ids = nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    groups = lookup(nodes, component_ids, "component", "left").drop("component")
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document ID per group from ``find_near_duplicate_groups``, preserving all columns.

    Kept rows with the same ID and text, such as those from a delivery loaded twice, are deduplicated.
    Rows with a null ID or no words belong to no group and are all kept.
    """
    groups = find_near_duplicate_groups(docs, likeness).where(
        isnotnull("doc_id") & (col("n_shingles") > 0)
    )
    duplicate_keys = stored(
        groups.groupBy(*ROW_KEY, "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
    )
    unique_docs = exclude_by_row_key(docs, duplicate_keys)
    repeated_kept_keys = duplicate_keys.where("kept")
    return (
        unique_docs
        if repeated_kept_keys.isEmpty()
        else unique_docs.union(select_one_per_key(docs, repeated_kept_keys))
    )


def _compute_signatures(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, SMALL_CHUNK_BYTES):
            shingle_sets = sketches.build_shingle_sets(
                RaggedArray.of_bytes(chunk["text"]), likeness.shingle_words
            )
            signatures = sketches.minhash(shingle_sets, likeness.samples)
            bands = sketches.compute_band_keys(signatures, likeness)
            summary = {
                "n_shingles": shingle_sets.lengths,
                **dict(
                    zip(
                        _FINGERPRINT,
                        sketches.compute_fingerprints(shingle_sets),
                        strict=True,
                    )
                ),
                "sketch": matrix_to_binary(
                    sketches.build_odd_sketches(signatures, likeness.sketch_bits)
                ),
                "bands": RaggedArray.of_lengths(
                    bands.ravel(), np.full(len(chunk), bands.shape[1])
                ).to_lists(np.int64),
            }
            yield pa.record_batch(
                {column: chunk[column] for column in ROW_KEY} | summary
            )

    return select_texts(docs, text_key()).mapInArrow(sketch_batches, _SUMMARY)


def _find_bucket_collisions(unique_docs: DataFrame) -> DataFrame:
    """Return one row per document and ``bucket``, with ``bucket_weight``, excluding singleton buckets."""
    entries = unique_docs.select(
        *ROW_KEY, "n_shingles", explode("bands").alias("bucket")
    )
    sizes = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.sum(_document_weight()).alias("bucket_weight")
    )
    shared_buckets = stored(sizes.where(col("size") > 1).drop("size"))
    members = lookup(
        entries.drop("n_shingles"),
        shared_buckets,
        "bucket",
        at_most=shared_buckets.count(),
    )
    return members.join(unique_docs.drop(*_FINGERPRINT, "copies"), list(ROW_KEY))


def _get_member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    keys = stored(members.select(*ROW_KEY).distinct())
    texts = lookup(
        select_texts(docs, text_key()), keys, ROW_KEY, "left_semi", at_most=keys.count()
    )
    return texts.dropDuplicates(list(ROW_KEY))


def _likely_pairs(members: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Pair each document with its two best candidates across all its buckets, as two-document tiles."""
    block_members = members.select(
        "bucket", _block_index("blocks").alias("part"), *ROW_KEY, "n_shingles", "sketch"
    )
    doc_key = struct(*ROW_KEY)
    candidate_key = struct(
        col("best.other_id").alias("doc_id"), col("best.other_key").alias("text_key")
    )
    pairs = (
        tiles.propose_candidate_pairs(block_members, likeness)
        .groupBy(*ROW_KEY, "choice")
        .agg(F.min(struct("rank", "other_id", "other_key")).alias("best"))
        .select(
            least(doc_key, candidate_key).alias("one"),
            greatest(doc_key, candidate_key).alias("two"),
        )
        .distinct()
    )
    tile_key = xxhash64("one").alias("bucket"), xxhash64("two").alias("part")
    return pairs.select(
        *tile_key, posexplode(array("one", "two")).alias("place", "key")
    ).select(
        *tiles.TILE_KEY,
        "key.*",
        col("key.doc_id").alias("component"),
        "place",
        array_repeat(lit(1), 1 - col("place")).alias("partners"),
    )


def _build_pending_tiles(members: DataFrame, block: int) -> DataFrame:
    """Build tiles pairing documents outside a bucket's main component (rows) with all bucket members (columns)."""
    weights = members.groupBy("bucket", "component").agg(
        F.sum(_document_weight()).alias("weight")
    )
    bucket_stats = weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        _block_count(F.sum("weight") - F.max("weight"), block).alias("row_blocks"),
    )
    in_main = col("component") == col("main")
    row_block = _block_index("row_blocks")
    column_block = _block_index("blocks")
    n_columns = col("blocks")
    zero = lit(0).cast("bigint")
    column_tiles = transform(
        sequence(zero, col("row_blocks") - 1),
        lambda row: row * n_columns + column_block,
    )
    row_tiles = transform(
        sequence(zero, n_columns - 1), lambda column: row_block * n_columns + column
    )
    tile_members = lookup(
        members, stored(bucket_stats.where(col("row_blocks") > 0)), "bucket"
    ).withColumn(
        "part",
        explode(
            when(in_main, column_tiles).otherwise(array_union(column_tiles, row_tiles))
        ),
    )
    role_flags = {
        "in_main": in_main,
        "is_row": ~in_main & (floor(col("part") / n_columns) == row_block),
        "is_column": col("part") % n_columns == column_block,
    }
    return tile_members.withColumns(role_flags).drop("main", "blocks", "row_blocks")


def _label_components(edges: DataFrame) -> DataFrame:
    """Map each ``component`` in ``edges`` to the ``label`` of the connected component it merges into."""
    return stored(connected_components(stored(edges)).toDF("component", "label"))


def _relabel_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = lookup(df, labels, "component", "left", at_most=labels.count())
    return labelled.withColumn("component", coalesce("label", "component")).drop(
        "label"
    )


def _document_weight() -> Column:
    return ceil(col("n_shingles") / _SHINGLES_PER_DOCUMENT)


def _block_count(weight: Column, block: int) -> Column:
    return ceil(weight / block)


def _block_index(block_count_col: str) -> Column:
    return pmod(xxhash64("bucket", *ROW_KEY), block_count_col)
