"""An exact Jaccard self-join on word shingles by prefix filtering (Xiao et al. 2008, "PPJoin+").

Each document is represented as its set of ``shingle_words``-word shingles after ASCII lowercasing. A shorter
text yields one shingle, and a text without words yields none. Rows without shingles or an id never match.
With all sets in the same rarest-first order, any two similar sets share a shingle in their short prefixes.
Candidate pairs go through the length, positional and suffix filters before their exact overlap is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.array_sums import Batches, sum_partition_arrays
from feira.llm.components import connected_components
from feira.llm.corpus import stepwise, select_clean_texts, exclude_doc_ids
from feira.llm.words import hash_ngrams, build_list_array, split_words, iter_text_chunks
from feira.operators.joins import salted_join
from feira.operators.parallelism import spread
from feira.sources.scratch import materialize

# Number of hash buckets for the suffix filter, which compares two suffixes by their per-bucket shingle counts.
_SUFFIX_CELLS = 256


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for the Jaccard join. Documents match when their similarity is at least ``percent`` percent.

    Shingles are ordered by corpus-wide document frequency, estimated by a hash sketch with ``sketch_counters``
    counters. The order does not affect which pairs match, but more counters produce fewer candidates.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_counters: int = 2**22

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and percent must lie between 1 and 100."
            )

    def prefix_length(self, size: int) -> int:
        """Return the prefix length that guarantees at least one shingle in common with any similar set."""
        return size * (100 - self.percent) // 100 + 1

    def reached(self, overlap, size, other_size):
        """Check whether the overlap meets the Jaccard threshold for these set sizes. Accepts numbers or columns."""
        return overlap * (100 + self.percent) >= (size + other_size) * self.percent


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component) for every row.

    To avoid all-pairs comparison in large near-duplicate groups, each document is first compared with one hub
    document per prefix shingle, and then only with candidates outside its connected component.
    """
    with stepwise(documents.sparkSession) as retain:
        index = _PrefixIndex(documents, similarity)
        hub_pairs = materialize(index.pairs_with_hubs())
        components = connected_components(
            index.verified(hub_pairs).select("doc_id", "other_id")
        )
        remaining_pairs = materialize(
            index.pairs_across(components).join(
                hub_pairs, ["doc_id", "other_id"], "left_anti"
            )
        )
        new_edges = materialize(
            index.verified(remaining_pairs).select("doc_id", "other_id")
        )
        if not new_edges.isEmpty():
            components = connected_components(components.union(new_edges))
        members = salted_join(
            index.members,
            components.toDF("set_id", "component_id"),
            ["set_id"],
            ["doc_id"],
            "left",
        )
        return retain(
            members.selectExpr(
                "doc_id", "n_shingles", "coalesce(component_id, set_id) AS component_id"
            )
        )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets and a mapping from each row to its set.

    The first DataFrame has ``doc_id``, the larger ``other_id`` and their ``jaccard`` similarity. Both ids refer to
    ``set_id`` in the second DataFrame, which is the smallest id among documents with an identical shingle set.
    """
    with stepwise(documents.sparkSession) as retain:
        index = _PrefixIndex(documents, similarity)
        empty_components = documents.sparkSession.range(0).selectExpr(
            "id AS node", "id AS component_id"
        )
        return retain(
            index.verified(materialize(index.pairs_across(empty_components)))
        ), retain(index.members)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate cluster or a null id, preserving all columns."""
    return exclude_doc_ids(
        documents,
        cluster_near_duplicates(documents, similarity).filter("doc_id > component_id"),
    )


class _PrefixIndex:
    """Inverted index of the prefix shingles shared by distinct sets.

    A posting holds a ``shingle``, a set's ``doc_id`` and ``size``, the length of the ``suffix`` starting at
    the shingle, and the preceding shingle (``before``). Two sets only need to be paired at their first shared
    shingle, so pairs of postings with the same preceding shingle are skipped.
    """

    def __init__(self, documents: DataFrame, similarity: SimilaritySettings):
        self._similarity = similarity
        self._texts = select_clean_texts(documents)
        partitioned_texts = spread(self._texts)
        self._frequencies = documents.sparkSession.sparkContext.broadcast(
            _build_frequency_sketch(partitioned_texts, similarity)
        )
        records = materialize(self._prefixes(partitioned_texts))
        valid_records = records.filter("size > 0 AND doc_id IS NOT NULL")
        set_ids = materialize(
            valid_records.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
        )
        self.members = salted_join(
            records.drop("prefix"), set_ids, ["digest"], ["doc_id"], "left"
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "if(set_id <= doc_id, set_id, doc_id) AS set_id",
        )
        distinct_sets = materialize(
            valid_records.join(
                set_ids.selectExpr("set_id AS doc_id"), "doc_id", "left_semi"
            )
        )
        postings = distinct_sets.selectExpr(
            "doc_id", "size", "prefix", "posexplode(prefix) AS (position, shingle)"
        )
        postings = postings.selectExpr(
            "shingle",
            "doc_id",
            "size",
            "size - position AS suffix",
            "coalesce(get(prefix, position - 1), doc_id) AS before",
        )
        shingle_stats = postings.groupBy("shingle").agg(
            (F.min("before") < F.max("before")).alias("from_several")
        )
        shared_shingles = materialize(
            shingle_stats.filter("from_several").select("shingle")
        )
        self._postings = materialize(
            salted_join(postings, shared_shingles, ["shingle"], ["doc_id"], "left_semi")
        )

    def pairs_with_hubs(self) -> DataFrame:
        """Return candidate pairs with each shingle's hub, the set where it has the earliest relative position."""
        hub_candidate = F.struct(
            (F.col("suffix") / F.col("size")).alias("share"), *_alias_as_other()
        )
        hubs = (
            self._postings.groupBy("shingle")
            .agg(F.max(hub_candidate).alias("hub"))
            .select("shingle", "hub.*")
        )
        return self._candidates(
            salted_join(self._postings, hubs, ["shingle"], ["doc_id"])
        )

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets belong to different ``components``."""
        postings = self._postings.join(
            components.toDF("doc_id", "class"), "doc_id", "left"
        )
        postings = materialize(
            postings.withColumn("class", F.coalesce("class", "doc_id"))
        )
        component_stats = postings.groupBy("shingle", "class").agg(
            F.count("*").alias("sets"), F.min("size").alias("size")
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            F.max(F.struct("sets", "class"))["class"].alias("main_class"),
            F.min("size").alias("least_size"),
            F.count("*").alias("classes"),
        )
        postings = salted_join(
            postings, shingle_stats.filter("classes > 1"), ["shingle"], ["doc_id"]
        )
        can_match = self._similarity.reached(
            F.col("suffix"), F.col("size"), F.col("least_size")
        )
        postings = materialize(postings.filter(can_match))
        # In every pair, at least one set is outside the shingle's largest component, and the smaller set has the
        # shingle in its indexing prefix (the shorter prefix needed to match a set of equal size). Outside postings
        # in the indexing prefix therefore join with all postings, while other outside postings join only with
        # the largest component's indexing-prefix postings.
        in_index_prefix = self._similarity.reached(
            F.col("suffix"), F.col("size"), F.col("size")
        )
        is_outside = F.col("class") != F.col("main_class")
        outside_postings = postings.filter(is_outside).select(
            "shingle", in_index_prefix.alias("meets_early"), *_alias_as_other("class")
        )
        join_flags = F.when(
            in_index_prefix & ~is_outside, F.lit([True, False])
        ).otherwise(F.lit([True]))
        all_postings = postings.withColumn("meets_early", F.explode(join_flags))
        posting_pairs = salted_join(
            all_postings,
            outside_postings,
            ["shingle", "meets_early"],
            ["doc_id"],
            slice_rows=512,
        )
        return self._candidates(posting_pairs.filter("class != other_class"))

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``jaccard`` for the materialized ``candidates`` that meet the threshold."""
        similarity = self._similarity
        frequencies = self._frequencies
        schema = "doc_id long, other_id long, jaccard double"
        if candidates.isEmpty():
            return candidates.selectExpr("doc_id", "other_id", "0d AS jaccard")

        def build_shingle_sets(batches: Batches) -> Batches:
            for chunk in iter_text_chunks(batches):
                ordered_sets = _iter_frequency_ordered_sets(
                    chunk["text"], similarity, frequencies.value
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "shingles": [shingles.tobytes() for shingles in ordered_sets],
                    }
                )

        def verify_pairs(batches: Batches) -> Batches:
            for batch in batches:
                set_pairs = zip(batch["shingles"], batch["other_shingles"])
                scores = np.array(
                    [
                        _jaccard(similarity, left.as_py(), right.as_py())
                        for left, right in set_pairs
                    ],
                    float,
                )
                yield batch.select(["doc_id", "other_id"]).append_column(
                    "jaccard", pa.array(scores)
                ).filter(scores > 0)

        candidate_ids = materialize(
            candidates.selectExpr(
                "explode(array(doc_id, other_id)) AS doc_id"
            ).distinct()
        )
        texts = self._texts.join(candidate_ids, "doc_id", "left_semi")
        sets = materialize(
            texts.mapInArrow(build_shingle_sets, "doc_id long, shingles binary")
        )
        pairs = salted_join(candidates, sets, ["doc_id"], ["other_id"], "left")
        pairs = salted_join(
            pairs,
            sets.toDF("other_id", "other_shingles"),
            ["other_id"],
            ["doc_id"],
            "left",
        )
        return pairs.mapInArrow(verify_pairs, schema).distinct()

    def _prefixes(self, texts: DataFrame) -> DataFrame:
        similarity = self._similarity
        frequencies = self._frequencies

        def extract_prefixes(batches: Batches) -> Batches:
            for chunk in iter_text_chunks(batches):
                sets = list(
                    _iter_frequency_ordered_sets(
                        chunk["text"], similarity, frequencies.value
                    )
                )
                prefixes = [
                    shingles[: similarity.prefix_length(len(shingles))]
                    for shingles in sets
                ]
                columns = {
                    "doc_id": chunk["doc_id"],
                    "size": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "prefix": build_list_array(
                        [len(prefix) for prefix in prefixes], np.concatenate(prefixes)
                    ),
                }
                yield pa.record_batch(columns)

        return texts.mapInArrow(
            extract_prefixes,
            "doc_id long, size long, digest binary, prefix array<long>",
        )

    def _candidates(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the distinct id pairs that pass the length and positional filters, smaller id first."""
        sizes = F.col("size"), F.col("other_size")
        length_filter = 100 * F.least(*sizes) >= self._similarity.percent * F.greatest(
            *sizes
        )
        positional_filter = self._similarity.reached(
            F.least("suffix", "other_suffix"), *sizes
        )
        filtered = posting_pairs.filter(
            F.expr("before != other_before AND doc_id != other_id")
            & length_filter
            & positional_filter
        )
        return filtered.selectExpr(
            "least(doc_id, other_id) doc_id", "greatest(doc_id, other_id) other_id"
        ).distinct()


def _alias_as_other(*extra_columns: str) -> list[Column]:
    """Alias a posting's columns as ``other_*`` for the right side of a self-join."""
    columns = (
        F.col(name).alias(f"other_{name}")
        for name in ("size", "suffix", "before", *extra_columns)
    )
    return [F.col("doc_id").alias("other_id"), *columns]


def _iter_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = hash_ngrams(hashes, range(1, shingle_words)).view(np.int64)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < shingle_words:
            yield hash_ngrams(hashes[start:stop], range(1, stop - start)).view(np.int64)
        else:
            doc_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            yield doc_shingles[
                np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
            ]


def _build_frequency_sketch(
    texts: DataFrame, similarity: SimilaritySettings
) -> np.ndarray:
    def count_shingles(batches: Batches) -> np.ndarray:
        counters = np.zeros(similarity.sketch_counters, np.float32)
        for chunk in iter_text_chunks(batches):
            shingles = np.concatenate(
                list(_iter_shingle_sets(chunk["text"], similarity.shingle_words))
            )
            np.add.at(counters, shingles % len(counters), np.float32(1))
        return counters

    return sum_partition_arrays(
        texts.select("text"), similarity.sketch_counters, count_shingles
    )


def _iter_frequency_ordered_sets(
    texts: pa.Array, similarity: SimilaritySettings, frequencies: np.ndarray
) -> Iterator[np.ndarray]:
    for shingles in _iter_shingle_sets(texts, similarity.shingle_words):
        yield shingles[
            np.argsort(frequencies[shingles % len(frequencies)], kind="stable")
        ]


def _jaccard(
    similarity: SimilaritySettings, left_bytes: bytes, right_bytes: bytes
) -> float:
    """Return the Jaccard similarity of two serialized, ordered shingle sets, or 0.0 if it is below the threshold."""
    left = np.frombuffer(left_bytes, np.int64)
    right = np.frombuffer(right_bytes, np.int64)
    prefixes = (
        shingles[: similarity.prefix_length(len(shingles))]
        for shingles in (left, right)
    )
    shared_shingles, left_idx, right_idx = np.intersect1d(
        *prefixes, assume_unique=True, return_indices=True
    )
    if not len(shared_shingles):
        return 0.0
    suffixes = left[left_idx.min() :], right[right_idx.min() :]
    max_overlap = np.minimum(
        *(
            np.bincount(suffix % _SUFFIX_CELLS, minlength=_SUFFIX_CELLS)
            for suffix in suffixes
        )
    ).sum()
    if not similarity.reached(max_overlap, len(left), len(right)):
        return 0.0
    overlap = len(np.intersect1d(*suffixes, assume_unique=True))
    return (
        overlap / (len(left) + len(right) - overlap)
        if similarity.reached(overlap, len(left), len(right))
        else 0.0
    )
