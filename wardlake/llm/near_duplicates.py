"""Near-duplicate detection using ProbMinHash signatures, LSH banding and exact verification.

Documents whose signatures match in a band share a bucket. A bucket may hold a third of the corpus, so its pairs
are never materialised. Instead:

1. Exact duplicates are collapsed into one document before banding.
2. Each bucket member is verified against the bucket's lead (its smallest id). This takes linear time and merges
   most of any large group into one class.
3. Only cross-class pairs remain. Buckets that still have such pairs are split into blocks of bounded size, and
   each pair of blocks (a *tile*) is one unit of work. Tiles within the bucket's largest class are skipped.
   A tile returns only the edges that merge classes.
4. Pages with the same template but different content share buckets without being near duplicates. Before a
   *crowded* bucket is tiled, each member's *overlap* is therefore computed: the fraction of its weight in shingles
   that also occur in another class. Overlaps u and v give an upper bound of 1 / (1 / u + 1 / v - 1) on the
   similarity, and tiles are pruned when that bound is below the threshold.

Bucket sizes are not capped, so the result is the same as verifying every pair in every bucket.
"""

import math
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, make_valid_utf8, xxhash64

from wardlake.functions.sql import exprs, comma_separated
from wardlake.llm.batches import expand_groups, map_texts, iter_slices
from wardlake.llm.corpus import prepare_document_join, select_texts, unique_column_name
from wardlake.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from wardlake.operators.components import connected_components
from wardlake.operators.joins import join_lookup
from wardlake.operators.staging import stage

_SKETCH_SCHEMA = "doc_id bigint, digest bigint, signature binary"
_SHINGLE_SHARE_SCHEMA = "doc_id bigint, class_id bigint, shingle bigint, share double"
_EDGE_SCHEMA = "a bigint, b bigint"
_BLOCK_BYTES = 8 * 1024 * 1024

# Bit flags for a block's `kind`, one per reason to skip comparing its members. Blocks sharing a flag are not paired.
_MAIN_CLASS, _LOW_OVERLAP = 1, 2
_N_KINDS = 4


class SimilarityConfig(NamedTuple):
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 10,000 for pairs at the threshold, and lower above it.
    `block_docs` only controls the size of each unit of work and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5
    block_docs: int = 256

    @property
    def size(self) -> int:
        return self.bands * self.band_size

    @property
    def least_agreement(self) -> float:
        """Minimum matching signature positions: four standard deviations below the mean for a pair at the threshold."""
        return self.size * self.threshold - 4 * math.sqrt(
            self.size * self.threshold * (1 - self.threshold)
        )

    @property
    def least_overlaps(self) -> tuple[float, float]:
        """Minimum overlap for both documents of a similar pair, and for at least one, less a rounding tolerance."""
        return self.threshold - 1e-6, 2 * self.threshold / (1 + self.threshold) - 1e-6

    def holds(self, x: Shingles, y: Shingles) -> bool:
        return probability_jaccard(x, y) >= self.threshold - 1e-9


def find_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its connected component of near duplicates.

    Case and whitespace are ignored. Null and empty texts are duplicates of each other, and a text shorter than a
    shingle matches only exact duplicates. Rows with a null id are excluded from matching and get a null class.
    Duplicate rows get the same class. Texts are never truncated, extra columns are ignored, and empty input
    returns an empty result.
    """
    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    sketches = stage(
        map_texts(texts, partial(_sketch_batch, similarity), _SKETCH_SCHEMA)
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL")
    originals = stage(
        valid_sketches.groupBy("digest", "signature").agg(
            expr("min(doc_id) AS original_id")
        )
    )

    members = _bucket_members(
        originals.selectExpr("original_id AS doc_id", "signature"), similarity
    )
    candidates = stage(
        texts.join(
            prepare_document_join(members.select("doc_id")), "doc_id", "left_semi"
        ).distinct()
    )
    initial_components = connected_components(
        _edges_to_bucket_leads(members, candidates, similarity)
    )
    described = (
        candidates.join(
            originals.selectExpr("original_id AS doc_id", "signature"), "doc_id"
        )
        .join(initial_components, expr("doc_id = node"), "left")
        .selectExpr(
            "doc_id", "text", "signature", "coalesce(component, doc_id) AS class_id"
        )
    )
    tiles = _tiles(members.filter("doc_id <> lead_id"), stage(described), similarity)
    cross_class_edges = tiles.groupBy("bucket", "low_block", "high_block").applyInArrow(
        lambda tile: _find_edges_in_tile(similarity, tile), _EDGE_SCHEMA
    )
    classes = connected_components(cross_class_edges.union(initial_components))

    return (
        join_lookup(
            _with_content_key(sketches),
            _with_content_key(originals),
            ["digest", "signature"],
            "left",
        )
        .join(classes, expr("original_id = node"), "left")
        .selectExpr(
            "doc_id",
            "IF(doc_id IS NULL, NULL, coalesce(component, original_id)) AS class_id",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each class from `find_duplicate_classes`, with all its columns.

    Duplicate rows are reduced to one. Rows with a null id are deduplicated by text.
    """
    duplicate_ids = (
        find_duplicate_classes(docs, similarity)
        .filter("doc_id <> class_id")
        .select("doc_id")
    )
    temp_col = unique_column_name(docs, "place")
    retained = docs.join(
        prepare_document_join(stage(duplicate_ids).toDF(temp_col)),
        expr(f"doc_id = {temp_col}"),
        "left_anti",
    )
    row_number = expr(
        "row_number() OVER (PARTITION BY doc_id, xxhash64(text) ORDER BY doc_id)"
    )
    return (
        retained.withColumn(temp_col, row_number)
        .filter(f"{temp_col} = 1")
        .drop(temp_col)
    )


def _with_content_key(sketches: DataFrame) -> DataFrame:
    """Hash the signature so that `digest` and `signature` form a 128-bit join key for the content."""
    return sketches.withColumn("signature", xxhash64("signature"))


def _bucket_members(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the members of all LSH buckets with more than one document, with the bucket's `band` and `lead_id`."""
    width = 2 * similarity.band_size
    keys = (
        f"xxhash64({band}, substr(signature, {band * width + 1}, {width}))"
        for band in range(similarity.bands)
    )
    members = sketches.selectExpr(
        "doc_id", f"posexplode(array({comma_separated(keys)})) AS (band, bucket)"
    )
    buckets = members.groupBy("bucket").agg(
        *exprs("min(doc_id) AS lead_id", "count(*) AS size")
    )
    return stage(
        join_lookup(members, buckets.filter("size > 1").drop("size"), ["bucket"])
    )


def _edges_to_bucket_leads(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = members.filter("doc_id <> lead_id").select("doc_id", "lead_id").distinct()
    leads = candidates.selectExpr("doc_id AS lead_id", "text AS lead_text")
    # Join on doc_id last to partition the pairs by their non-lead document, avoiding skew from frequent leads.
    return map_texts(
        pairs.join(leads, "lead_id").join(candidates, "doc_id"),
        partial(_verify_pairs, similarity),
        _EDGE_SCHEMA,
    )


def _tiles(
    members: DataFrame, described: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate each member that could still merge two classes to every tile that includes its block."""
    members = _prune_members(
        _mixed_bucket_members(members, described, similarity.block_docs),
        described,
        similarity,
    )
    block_counts = comma_separated(
        f"ceil(sum(IF(kind = {kind}, load, 0)) / {_BLOCK_BYTES})"
        for kind in range(_N_KINDS)
    )
    buckets = members.groupBy("bucket").agg(expr(f"array({block_counts}) AS n_blocks"))
    block_expr = f"kind + {_N_KINDS} * pmod(xxhash64(doc_id), n_blocks[kind])"
    kind_partners_expr = f"IF(n > 0 AND kind & other = 0, sequence(other, {_N_KINDS} * n - 1, {_N_KINDS}L), array())"
    partners_expr = f"flatten(transform(n_blocks, (n, other) -> {kind_partners_expr}))"
    replicated = join_lookup(members, buckets, ["bucket"]).selectExpr(
        "bucket",
        "band",
        "doc_id",
        f"{block_expr} AS block",
        f"explode({partners_expr}) AS partner",
    )
    tiles = replicated.selectExpr(
        "*",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    )
    return tiles.drop("partner").join(described, "doc_id")


def _mixed_bucket_members(
    members: DataFrame, described: DataFrame, block_docs: int
) -> DataFrame:
    """Return members of multi-class buckets. A bucket is `crowded` if its load outside `main_class` exceeds a block."""
    load_expr = f"greatest(octet_length(text), {_BLOCK_BYTES // block_docs}) AS load"
    members = stage(
        members.drop("lead_id").join(
            described.selectExpr("doc_id", "class_id", load_expr), "doc_id"
        )
    )
    mixed_buckets = (
        members.groupBy("bucket", "class_id")
        .agg(expr("sum(load) AS load"))
        .groupBy("bucket")
        .agg(*exprs("max(struct(load, class_id)) AS main", "sum(load) AS total"))
        .filter("total > main.load")
        .selectExpr(
            "bucket",
            "main.class_id AS main_class",
            f"total - main.load > {_BLOCK_BYTES} AS crowded",
        )
    )
    return stage(join_lookup(members, mixed_buckets, ["bucket"]))


def _prune_members(
    members: DataFrame, described: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add each member's `kind` flags and drop members of crowded buckets whose overlap is too low for any match."""
    crowded_docs = described.join(
        stage(members.filter("crowded").select("doc_id").distinct()), "doc_id"
    )
    shares = map_texts(
        crowded_docs.drop("signature"),
        partial(_shares, similarity),
        _SHINGLE_SHARE_SCHEMA,
    )
    common_shingles = (
        shares.groupBy("shingle")
        .agg(expr("min(class_id) < max(class_id) AS common"))
        .filter("common")
    )
    overlaps = (
        join_lookup(shares, common_shingles, ["shingle"])
        .groupBy("doc_id")
        .agg(expr("sum(share) AS overlap"))
    )
    min_overlap_both, min_overlap_either = similarity.least_overlaps
    kind_expr = f"IF(class_id = main_class, {_MAIN_CLASS}, 0) + IF(crowded AND overlap < {min_overlap_either}D, {_LOW_OVERLAP}, 0)"
    retained = members.join(overlaps, "doc_id", "left").filter(
        f"NOT crowded OR overlap >= {min_overlap_both}D"
    )
    return stage(
        retained.selectExpr("bucket", "band", "doc_id", "load", f"{kind_expr} AS kind")
    )


def _sketch_batch(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    shingles = weighted_shingles(batch["text"], similarity.shingle_words)
    signatures = compute_signatures(shingles, similarity.size)
    return {
        "doc_id": batch["doc_id"],
        "digest": shingles.digests(),
        "signature": [row.tobytes() for row in signatures],
    }


def _shares(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    shingles = weighted_shingles(batch["text"], similarity.shingle_words)
    rows, _ = expand_groups(np.diff(shingles.first))
    return {
        "doc_id": batch["doc_id"].take(rows),
        "class_id": batch["class_id"].take(rows),
        "shingle": shingles.ids.view(np.int64),
        "share": shingles.weights
        / np.add.reduceat(shingles.weights, shingles.first[:-1])[rows],
    }


def _verify_pairs(similarity: SimilarityConfig, batch: pa.RecordBatch) -> dict:
    is_similar = []
    for chunk in iter_slices(batch["lead_text"]):
        docs, leads = (
            weighted_shingles(batch[column][chunk], similarity.shingle_words)
            for column in ("text", "lead_text")
        )
        is_similar += [
            similarity.holds(docs.of(row), leads.of(row))
            for row in range(chunk.stop - chunk.start)
        ]
    return {
        "a": batch["doc_id"].filter(is_similar),
        "b": batch["lead_id"].filter(is_similar),
    }


def _find_edges_in_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidate pairs, skipping those whose classes were merged by an earlier edge in the tile."""
    texts = tile["text"].combine_chunks()
    classes = tile["class_id"].to_numpy().copy()
    get_shingles = cache(
        lambda row: weighted_shingles(texts[row : row + 1], similarity.shingle_words)
    )
    edges = []
    for left, right in _find_candidate_pairs(similarity, tile):
        if classes[left] != classes[right] and similarity.holds(
            get_shingles(left), get_shingles(right)
        ):
            edges.append({"a": classes[left], "b": classes[right]})
            classes[classes == classes[right]] = classes[left]
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))


def _find_candidate_pairs(
    similarity: SimilarityConfig, tile: pa.Table
) -> list[tuple[int, int]]:
    """Return row pairs with enough signature agreement, best first, skipping pairs that collide in an earlier band."""
    low_block, high_block, band = (
        tile[column][0].as_py() for column in ("low_block", "high_block", "band")
    )
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint16
    ).reshape(len(tile), -1)
    blocks = tile["block"].to_numpy()
    classes = tile["class_id"].to_numpy()
    left, right = np.nonzero(
        (blocks == low_block)[:, None]
        & (blocks == high_block)
        & (classes[:, None] != classes)
    )
    if low_block == high_block:
        left, right = left[left < right], right[left < right]
    matches = (signatures[left] == signatures[right]).reshape(
        -1, similarity.bands, similarity.band_size
    )
    agreement = matches.sum(axis=(1, 2))
    candidates = np.flatnonzero(agreement >= similarity.least_agreement)
    candidates = candidates[~matches[candidates, :band].all(axis=2).any(axis=1)]
    candidates = candidates[np.argsort(-agreement[candidates])]
    return list(zip(left[candidates].tolist(), right[candidates].tolist()))
