"""Near-duplicate document detection using SetSketch and locality-sensitive hashing (LSH) over word shingles.

Documents with identical shingle sets are first deduplicated to one representative. Representatives whose registers
match in a band share an LSH bucket. Candidate pairs from a bucket are filtered by a joint likelihood estimate of their
similarity, then verified against the full shingle sets.

Connected components only need a spanning set of links, so the pairs in a bucket are never fully enumerated:

1. Compare each member with the bucket's two pivots. This links most of a near-duplicate group in linear time.
2. In buckets that still span several components, prune members that provably overlap too little with any other
   component. This clears buckets caused by a passage that many dissimilar documents quote.
3. Compare the remaining members across components in bounded blocks, so large buckets never cause missed links.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from airlens.llm.arrays import (
    sizes_to_bounds,
    from_binary_array,
    from_list_array,
    mix64,
    run_start_mask,
    to_binary_array,
    to_list_array,
    window_hashes,
)
from airlens.llm.frames import (
    with_arrow_columns,
    hint_shuffle_hash,
    text_column,
    deduplicate_by_doc_id,
    create_workspace,
)
from airlens.llm.set_sketch import REGISTER_TYPE, SetSketch
from airlens.llm.texts import TextBatch, to_utf8_bytes
from airlens.operators.identity import connected_components
from airlens.operators.ordering import first_per_key
from airlens.operators.skew import splittable_join

# Per-document overhead, in shingles, used when sizing blocks. It bounds a block's document count as well as its bytes.
_MEMBER_WEIGHT = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles reaches ``percent``."""

    shingle_words: int = 5
    percent: int = 75
    sketch: SetSketch = SetSketch()

    def links(self, overlap, left_size, right_size):
        """Return whether the overlap and set sizes meet the Jaccard threshold. Accepts scalars, arrays and columns."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def shingle_sets(self, column: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after lowercasing ASCII letters."""
        texts = TextBatch([text.lower() for text in to_utf8_bytes(column)])
        word_hashes = texts.word_hashes()
        shingles = window_hashes(word_hashes, self.shingle_words)
        sets = []
        for start, count in zip(texts.word_bounds.tolist(), texts.word_counts.tolist()):
            if count < self.shingle_words:
                sets.append(
                    mix64(
                        window_hashes(word_hashes[start : start + count], count) + count
                    )
                )
            else:
                sorted_shingles = np.sort(
                    shingles[start : start + count - self.shingle_words + 1]
                )
                sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
        return sets

    def registers_in(self, column: pa.Array) -> np.ndarray:
        return (
            from_binary_array(column.cast(pa.large_binary()))[0]
            .view(REGISTER_TYPE)
            .reshape(-1, self.sketch.size)
        )


def sketch_documents(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, shingle set digest (``content``) and sketch ``registers``."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = similarity.shingle_sets(batch["text"])
        sizes = [len(shingles) for shingles in shingle_sets]
        registers = similarity.sketch.registers(
            np.concatenate(shingle_sets), sizes_to_bounds(sizes)
        )
        return {
            "n_shingles": sizes,
            "content": [
                hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
            ],
            "registers": to_binary_array(
                registers.tobytes(),
                np.arange(len(shingle_sets) + 1) * registers[0].nbytes,
            ),
        }

    schema = "n_shingles bigint, content binary, registers binary"
    return with_arrow_columns(
        docs.select("doc_id", text_column()),
        ["text"],
        sketch_batch,
        schema,
        batch_bytes=1 << 20,
    ).drop("text")


def _get_bucket_members(representatives: DataFrame, sketch: SetSketch) -> DataFrame:
    """Return the members of every LSH bucket that contains more than one document."""
    band_bytes = sketch.band_registers * REGISTER_TYPE.itemsize
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    banded = representatives.withColumn(
        "band", explode(sequence(lit(0), lit(sketch.bands - 1)))
    )
    members = banded.select(bucket.alias("bucket"), "band", "doc_id", "n_shingles")
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    return splittable_join(
        members,
        shared_buckets.select("bucket").hint("shuffle_hash"),
        ["bucket"],
        "left_semi",
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's ``pivots``: a random member and the smallest one, which has the least unshared content."""
    size_sort_key = shiftleft("n_shingles", 32) + F.hash("doc_id")
    pivots = array(
        min_by("doc_id", xxhash64("doc_id")), min_by("doc_id", size_sort_key)
    )
    return splittable_join(
        members, members.groupBy("bucket").agg(pivots.alias("pivots")), ["bucket"]
    )


def _build_shingle_profiles(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the given ``sketches`` with the full shingle sets of their documents."""

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = similarity.shingle_sets(batch["text"])
        return {
            "shingles": to_list_array(
                np.concatenate(sets).view(np.int64),
                sizes_to_bounds(list(map(len, sets))),
            )
        }

    profiles = with_arrow_columns(
        docs.join(hint_shuffle_hash(sketches), "doc_id"),
        ["text"],
        shingle_batch,
        "shingles array<bigint>",
    )
    return profiles.select("doc_id", "n_shingles", "registers", "shingles")


def _join_pair_profiles(
    pairs: DataFrame, profiles: DataFrame, *columns: str
) -> DataFrame:
    for side in ("pivot", "member"):
        prefixed = profiles.select(
            col("doc_id").alias(side),
            *(col(name).alias(f"{side}_{name}") for name in columns),
        )
        pairs = splittable_join(pairs, prefixed, [side])
    return pairs


def _canonical_link(left_col: str, right_col: str) -> list[Column]:
    return [
        greatest(left_col, right_col).alias("high"),
        least(left_col, right_col).alias("low"),
    ]


def _find_pivot_links(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified links between bucket members and their pivots."""

    def flag_candidates(batch: pa.RecordBatch) -> dict:
        left, right, *sizes = batch.columns
        registers = similarity.registers_in(left), similarity.registers_in(right)
        comparison = similarity.sketch.compare(
            *registers, *(size.to_numpy() for size in sizes)
        )
        return {"plausible": comparison.may_reach(similarity.percent / 100)}

    pairs = members.select(
        col("doc_id").alias("member"), explode("pivots").alias("pivot")
    )
    pairs = _join_pair_profiles(
        pairs.filter(col("member") != col("pivot")).distinct(),
        profiles,
        "n_shingles",
        "registers",
    )
    input_cols = [
        "pivot_registers",
        "member_registers",
        "pivot_n_shingles",
        "member_n_shingles",
    ]
    candidates = (
        with_arrow_columns(pairs, input_cols, flag_candidates, "plausible boolean")
        .filter("plausible")
        .select("pivot", "member")
    )
    overlap = F.size(array_intersect("pivot_shingles", "member_shingles")).cast(
        "bigint"
    )
    sizes = (
        F.size(name).cast("bigint") for name in ("pivot_shingles", "member_shingles")
    )
    verified = _join_pair_profiles(candidates, profiles, "shingles").filter(
        similarity.links(overlap, *sizes)
    )
    return verified.select(*_canonical_link("pivot", "member"))


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return splittable_join(members, mixed_buckets, ["bucket"], "left_semi")


def _get_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return non-pivot members with their ``component``, for buckets where they still span several components."""
    non_pivots = members.filter(~array_contains("pivots", col("doc_id"))).drop("pivots")
    with_components = non_pivots.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    return _filter_mixed_buckets(
        with_components.withColumn("component", coalesce("component", "doc_id"))
    )


def _prune_unlinkable_members(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that cannot link to another component in their bucket.

    The number of a member's shingles that occur in any other component is an upper bound on its overlap with a
    candidate. The member is kept only if that bound meets the threshold for the best-case candidate size.
    """
    shingles = profiles.join(
        members.select("doc_id", "component").distinct(), "doc_id"
    ).select("doc_id", "component", explode("shingles").alias("shingle"))
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("crosses")
    )
    max_overlaps = (
        splittable_join(
            shingles, shingle_flags.filter("crosses"), ["shingle"], "left_semi"
        )
        .groupBy("doc_id")
        .count()
    )
    min_sizes = members.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    return (
        splittable_join(members.join(max_overlaps, "doc_id"), min_sizes, ["bucket"])
        .filter(
            similarity.links(
                col("count"), col("n_shingles"), greatest("smallest", "count")
            )
        )
        .select(*members.columns)
    )


def _find_block_links(
    members: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return enough verified links to merge all linkable components within each bucket.

    A bucket's largest component gets dedicated blocks, which are not compared with each other. A pair is checked only
    in the first band it shares, and only while its documents are in different components.
    """

    def link_block_pair(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by(
            [("block", "ascending"), ("doc_id", "ascending")]
        )
        ids, blocks, sizes = (
            block_pair[name].to_numpy() for name in ("doc_id", "block", "n_shingles")
        )
        components = block_pair["component"].to_numpy().copy()
        links = []
        registers = similarity.registers_in(block_pair["registers"].combine_chunks())
        shingles, bounds = from_list_array(block_pair["shingles"].combine_chunks())
        shingle_sets = np.split(shingles.to_numpy(), bounds[1:-1])
        band, left_block, right_block = (
            block_pair[name][0].as_py() for name in ("band", "first", "second")
        )
        for left in np.flatnonzero(blocks == left_block):
            candidates = np.flatnonzero(
                (blocks == right_block) & (components != components[left])
            )
            candidates = candidates[candidates > left]
            candidates = candidates[
                similarity.sketch.first_shared_band(
                    registers[left], registers[candidates]
                )
                == band
            ]
            if not len(candidates):
                continue
            comparison = similarity.sketch.compare(
                registers[left], registers[candidates], sizes[left], sizes[candidates]
            )
            for right in candidates[comparison.may_reach(similarity.percent / 100)]:
                if components[right] != components[left]:
                    overlap = len(
                        np.intersect1d(
                            shingle_sets[left], shingle_sets[right], assume_unique=True
                        )
                    )
                    if similarity.links(overlap, sizes[left], sizes[right]):
                        components[components == components[right]] = components[left]
                        links.append((ids[left], ids[right]))
        return pa.table(
            list(np.array(links, np.int64).reshape(-1, 2).T), ["one", "other"]
        )

    weights = members.groupBy("bucket", "component").agg(
        F.sum(col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
    )
    block_counts = weights.groupBy("bucket").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        ceil(F.max("weight") / block_shingles).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias("outer"),
    )
    n_inner = col("inner")
    n_outer = col("outer")
    doc_hash = xxhash64("doc_id")
    in_largest = col("component") == col("largest")
    return (
        splittable_join(members, block_counts.filter(n_outer > 0), ["bucket"])
        .join(profiles.drop("n_shingles"), "doc_id")
        .withColumn(
            "block",
            when(in_largest, n_outer + pmod(doc_hash, n_inner)).otherwise(
                pmod(doc_hash, n_outer)
            ),
        )
        .withColumn(
            "meets",
            explode(
                sequence(
                    lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
                )
            ),
        )
        .withColumns(
            {"first": least("block", "meets"), "second": greatest("block", "meets")}
        )
        .groupBy("bucket", "band", "first", "second")
        .applyInArrow(link_block_pair, "one bigint, other bigint")
        .select(*_canonical_link("one", "other"))
    )


def _compute_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    docs = docs.select(col("doc_id").cast("bigint"), text_column())
    with create_workspace(docs, "near-duplicates") as workspace:
        sketches = workspace.table(sketch_documents(docs, similarity))
        linkable = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
        representatives = workspace.table(
            first_per_key(linkable, ["content"], ["doc_id"])
        )
        members = workspace.table(
            _with_pivots(
                workspace.table(_get_bucket_members(representatives, similarity.sketch))
            )
        )
        candidates = representatives.join(members.select("doc_id").distinct(), "doc_id")
        profiles = workspace.table(
            _build_shingle_profiles(docs, candidates, similarity)
        )

        components = connected_components(
            workspace.table(_find_pivot_links(members, profiles, similarity))
        )
        unresolved = workspace.table(_get_unresolved_members(members, components))
        if not unresolved.isEmpty():
            unresolved = workspace.table(
                _prune_unlinkable_members(unresolved, profiles, similarity)
            )
            block_links = workspace.table(
                _find_block_links(unresolved, profiles, similarity, block_shingles)
            )
            components = (
                components
                if block_links.isEmpty()
                else connected_components(components.union(block_links))
            )

        content_components = representatives.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        ).select("content", coalesce("component", "doc_id").alias("component"))
        component = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
        with_components = splittable_join(
            sketches, content_components, ["content"], "left"
        )
        is_kept = component.eqNullSafe(col("doc_id"))
        return workspace.keep(
            with_components.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and only the document with that id is kept. A text
    shorter than a shingle counts as one shingle; null or blank texts have none and are never linked. Texts are not
    truncated, and the similarity threshold is inclusive. Rows are deduplicated by ``doc_id``, keeping the greatest
    text. Rows with a null id are never linked and are kept with a null component. Other columns are ignored.
    ``block_shingles`` bounds memory per task and does not affect the result.
    """
    return _compute_duplicate_groups(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), similarity, block_shingles
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return the unchanged rows of the documents that ``near_duplicate_groups`` keeps, one per group."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = hint_shuffle_hash(
        _compute_duplicate_groups(docs, similarity, block_shingles)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return (
        docs.select("doc_id", struct("*").alias("row"))
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )
