"""Self-join documents on the Jaccard similarity of their word shingles.

MinHash LSH generates candidates: pairs of texts that collide in at least one band. Their signatures
are compared incrementally, and a pair is pruned as soon as it is unlikely to reach the threshold.
Texts are fetched and compared exactly only for the remaining pairs (Satuluri and Parthasarathy,
2012).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from musterbook.errors import InputError
from musterbook.functions.sql import listed
from musterbook.llm.arrays import binary_column, flat_bytes
from musterbook.llm.frames import (
    DOCUMENT_KEY,
    map_texts,
    map_tiles,
    materialize,
    join_document_attributes,
)
from musterbook.llm.links import (
    LINK_SUMMARY_SCHEMA,
    resolve_duplicate_groups,
    summarize_links,
)
from musterbook.llm.shingles import (
    MINHASH_TYPE,
    compute_jaccard_similarities,
    compute_signatures,
)
from musterbook.operators.joins import left_join_lookup, splittable_join
from musterbook.operators.ranking import deduplicate_by_key

_HOME_BAND = -1
_TILE_KEY = ["band", "bucket", "low", "high"]
_HASHES_PER_STEP = 32
_PAIRS_PER_STEP = 1 << 14

Schedule = list[tuple[slice, int]]


class JaccardSettings(NamedTuple):
    """Similarity criteria, error tolerance and block sizes for the join.

    A shingle is ``width`` lowercased, whitespace-delimited words. LSH banding misses a pair at the
    ``threshold`` with probability below ``tolerance``, and pruning drops pairs whose posterior is
    below ``tolerance``. A task compares two blocks of texts at a time, each limited to roughly
    ``block_texts`` texts and ``block_words`` words.
    """

    width: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    hashes_per_band: int = 5
    block_texts: int = 1024
    block_words: int = 500_000

    @property
    def bands(self) -> int:
        miss_prob = 1 - self.threshold**self.hashes_per_band
        return math.ceil(math.log(self.tolerance, miss_prob)) if miss_prob else 1

    @property
    def hashes(self) -> int:
        return self.bands * self.hashes_per_band

    def schedule(self) -> Schedule:
        """Return the signature slice and minimum cumulative match count for each pruning step."""
        bounds = [*range(0, self.hashes, _HASHES_PER_STEP), self.hashes]
        return [
            (slice(start, end), self.fewest_matches(end))
            for start, end in pairwise(bounds)
        ]

    def fewest_matches(self, n_compared: int) -> int:
        """Return the minimum matches in ``n_compared`` hashes for a posterior >= ``tolerance``.

        Under a uniform prior, the posterior probability that the match rate is at least ``t``,
        given ``m`` matches in ``n`` hashes, is the binomial CDF at ``m`` for ``n + 1`` trials with
        success probability ``t``.
        """
        if (t := self.threshold) == 1:
            return n_compared
        n = n_compared + 1
        binomial_pmf = (
            math.exp(
                math.log(math.comb(n, m)) + m * math.log(t) + (n - m) * math.log(1 - t)
            )
            for m in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(binomial_pmf))


class JaccardJoin:
    """Near-duplicate detection for ``docs``. The constructor eagerly finds and prunes candidates.

    Texts with the same word sequence are exact duplicates and are always linked. A text with fewer
    than ``width`` words is a single shingle. Null texts and texts without words are never linked.
    Long texts are not truncated, and the threshold is inclusive. Duplicate rows are treated like
    any other exact duplicates. A group is identified by its lowest id, or null if all its ids are
    null. Empty input yields no groups, pairs or deduplicated rows.
    """

    def __init__(
        self, docs: DataFrame, settings: JaccardSettings = JaccardSettings()
    ) -> None:
        if not (
            0 < settings.threshold <= 1
            and 0 < settings.tolerance < 1
            and settings.width > 0
        ):
            raise InputError(
                "the width must be positive, the threshold and tolerance from 0 to 1"
            )
        self._docs, self._settings = docs, settings
        output_ddl = "content BINARY, n_words BIGINT, signature BINARY"
        sketch_fn = partial(_sketch_columns, settings)
        passthrough = [f"{DOCUMENT_KEY} AS document"]
        self._sketches = materialize(
            map_texts(docs, lambda: sketch_fn, output_ddl, passthrough)
        )
        agg_exprs = [
            "count(*) AS copies",
            "min(document) AS first",
            "first(signature) AS signature",
        ]
        self._nodes = materialize(
            self._sketches.filter("n_words > 0")
            .groupBy("content", "n_words")
            .agg(*map(expr, agg_exprs))
            .selectExpr("*", "monotonically_increasing_id() AS node")
        )
        output_ddl = (
            "band INT, bucket BIGINT, low INT, high INT, node BIGINT, partners BINARY"
        )
        tiles = _candidate_tiles(self._nodes, settings)
        prune_fn = partial(_prune_candidates, settings, settings.schedule())
        self._likely = materialize(map_tiles(tiles, _TILE_KEY, prune_fn, output_ddl))

    def groups(self) -> DataFrame:
        """Return each row's ``doc_id``, its group's ``class_id`` and ``n_links`` to other rows."""
        return self._members().selectExpr(
            "document.id AS doc_id",
            "coalesce(first, document).id AS class_id",
            "coalesce(n_links, 0) AS n_links",
        )

    def pairs(self) -> DataFrame:
        """Return ``doc_a``, ``doc_b`` and ``jaccard`` for each similar pair of distinct texts.

        Exact duplicates are represented by their first document; see :meth:`representatives`.
        """
        output_ddl = "a BIGINT, b BIGINT, jaccard DOUBLE"
        pairs = map_tiles(
            self._with_texts(),
            _TILE_KEY,
            partial(_list_pairs, self._settings),
            output_ddl,
        )
        for side in "ab":
            pairs = left_join_lookup(
                pairs,
                self._nodes.selectExpr(f"node {side}", f"first {side}_doc"),
                [side],
            )
        return pairs.selectExpr(
            "least(a_doc, b_doc).id AS doc_a",
            "greatest(a_doc, b_doc).id AS doc_b",
            "jaccard",
        )

    def representatives(self) -> DataFrame:
        """Map each row's ``doc_id`` to a ``representative``: the lowest id with the same words."""
        first_docs = self._nodes.select("content", "first")
        return left_join_lookup(self._sketches, first_docs, ["content"]).selectExpr(
            "document.id AS doc_id", "coalesce(first, document).id AS representative"
        )

    def deduplicated(self) -> DataFrame:
        """Return the input row with the lowest id in each group, unchanged.

        Ties are broken by the hash of the text, then by a hash of the whole row.
        """
        first_docs = self._members().filter("first IS NULL OR first = document")
        first_docs = materialize(first_docs.groupBy("document").count())
        deduped = join_document_attributes(
            self._docs, first_docs.filter("count = 1"), "left_semi"
        )
        if not (duplicate_keys := first_docs.filter("count > 1")).isEmpty():
            duplicate_rows = join_document_attributes(
                self._docs, duplicate_keys, "left_semi"
            )
            deduped = deduped.union(
                deduplicate_by_key(
                    duplicate_rows, ["document"], ["xxhash64(string(row))"]
                )
            )
        return deduped.select("row.*")

    def _members(self) -> DataFrame:
        verify_fn = partial(_summarize_tile_links, self._settings)
        groups = resolve_duplicate_groups(
            self._nodes,
            map_tiles(self._with_texts(), _TILE_KEY, verify_fn, LINK_SUMMARY_SCHEMA),
        )
        return left_join_lookup(
            self._sketches.select("document", "content"), groups, ["content"]
        )

    def _with_texts(self) -> DataFrame:
        candidates = self._nodes.join(self._likely.select("node").distinct(), "node")
        candidates = materialize(
            candidates.selectExpr("first AS document", "node", "copies")
        )
        texts = join_document_attributes(self._docs, candidates, "inner").selectExpr(
            "node", "copies", "make_valid_utf8(string(row.text)) AS text"
        )
        return self._likely.join(materialize(texts.distinct()), "node")


def _sketch_columns(settings: JaccardSettings, texts: pa.Array) -> list:
    digests, n_words, signatures = compute_signatures(
        texts, settings.width, settings.hashes
    )
    offsets = settings.hashes * np.arange(len(texts) + 1)
    return [digests, n_words, binary_column(signatures.ravel(), offsets)]


def _candidate_tiles(nodes: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Assign nodes to bounded-size tiles so that any two that collide in a band share a tile.

    Near-duplicates collide in most bands. To compare them only once, each node is assigned a
    ``home``, the lowest node id in any of its buckets. Nodes with the same home form an extra
    bucket, and an LSH bucket is kept only if it contains more than one home. Large buckets are
    hash-partitioned into blocks, and each pair of blocks is a tile.
    """
    band_bytes = settings.hashes_per_band * MINHASH_TYPE.itemsize
    starts = range(1, settings.bands * band_bytes, band_bytes)
    band_hashes = (
        f"xxhash64(substring(signature, {start}, {band_bytes}))" for start in starts
    )
    node_buckets = nodes.selectExpr(
        "node", f"posexplode(array({listed(band_hashes)})) AS (band, bucket)"
    )
    bucket_key = ["band", "bucket"]
    shared_buckets = node_buckets.groupBy(*bucket_key).agg(
        expr("min(node) AS lowest"), expr("count(*) AS size")
    )
    shared_buckets = shared_buckets.filter("size > 1").drop("size").hint("shuffle_hash")
    collisions = materialize(
        splittable_join(node_buckets, shared_buckets, bucket_key, "inner")
    )

    homes = collisions.groupBy("node").agg(expr("min(lowest) AS home"))
    homes = materialize(
        homes.join(nodes, "node").select("node", "home", "n_words", "signature")
    )
    bucket_members = (
        collisions.join(homes, "node")
        .select(*bucket_key, "node", "home", "n_words")
        .union(homes.selectExpr(str(_HOME_BAND), "home", "node", "home", "n_words"))
    )
    load_factor = f"greatest(count(*) / {settings.block_texts}, sum(n_words) / {settings.block_words})"
    required_buckets = (
        bucket_members.groupBy(*bucket_key)
        .agg(
            expr(f"int(least(ceil({load_factor}), count(*))) AS blocks"),
            expr(
                f"IF(band = {_HOME_BAND}, count(*) > 1, min(home) != max(home)) AS needed"
            ),
        )
        .filter("needed")
    )
    return (
        splittable_join(bucket_members, required_buckets, bucket_key, "inner")
        .join(homes.select("node", "signature"), "node")
        .selectExpr("*", "pmod(hash(node), blocks) AS block")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS facing")
        .selectExpr(
            *bucket_key,
            "least(block, facing) AS low",
            "greatest(block, facing) AS high",
            *("block", "node", "home", "signature"),
        )
    )


def _prune_candidates(
    settings: JaccardSettings, schedule: Schedule, tile: pa.Table
) -> dict:
    """Prune a tile's candidate pairs and return the nodes that remain in at least one pair.

    ``partners`` is a bitmask of the higher-numbered nodes that a node is paired with. A pair is
    assigned to its home bucket if both nodes have the same home, else to its first matching band.
    """
    tile = tile.sort_by("node")
    key = {name: tile[name][0].as_py() for name in _TILE_KEY}
    nodes, homes, blocks = (tile[name].to_numpy() for name in ("node", "home", "block"))
    signatures = _to_byte_matrix(tile["signature"]).view(MINHASH_TYPE)
    band_type = np.dtype((np.void, settings.hashes_per_band * MINHASH_TYPE.itemsize))
    bands = np.unique(signatures.view(band_type), return_inverse=True)[1].astype(
        np.int32
    )

    eligible = nodes[:, None] < nodes
    if key["low"] != key["high"]:
        eligible &= blocks[:, None] != blocks
    if key["band"] != _HOME_BAND:
        eligible &= homes[:, None] != homes
    pair_indices = np.flatnonzero(eligible)
    is_candidate = np.zeros_like(eligible)
    for start in range(0, len(pair_indices), _PAIRS_PER_STEP):
        a, b = np.divmod(pair_indices[start : start + _PAIRS_PER_STEP], len(nodes))
        a, b = likely_pairs(signatures, a, b, schedule)
        band_matches = bands[a] == bands[b]
        in_tile = (
            band_matches.any(axis=1)
            if key["band"] == _HOME_BAND
            else band_matches.argmax(axis=1) == key["band"]
        )
        is_candidate[a[in_tile], b[in_tile]] = True

    paired_rows = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    masks = np.packbits(is_candidate[np.ix_(paired_rows, paired_rows)], axis=1)
    key_columns = {name: [value] * len(paired_rows) for name, value in key.items()}
    return {
        **key_columns,
        "node": nodes[paired_rows],
        "partners": list(map(bytes, masks)),
    }


def likely_pairs(
    signatures: np.ndarray, a: np.ndarray, b: np.ndarray, schedule: Schedule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs (``a``, ``b``) whose posterior never falls below the tolerance."""
    matches = np.zeros(len(a), np.int64)
    for hash_slice, min_matches in schedule:
        matches += (signatures[a, hash_slice] == signatures[b, hash_slice]).sum(axis=1)
        keep_mask = matches >= min_matches
        a = a[keep_mask]
        b = b[keep_mask]
        matches = matches[keep_mask]
    return a, b


def _verify_candidates(
    settings: JaccardSettings, tile: pa.Table
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each row index of a node-sorted tile with its later matches and their similarities."""
    is_candidate = np.unpackbits(
        _to_byte_matrix(tile["partners"]), axis=1, count=len(tile)
    )
    texts = tile["text"].combine_chunks()
    for row, partners, similarity in compute_jaccard_similarities(
        texts, settings.width, is_candidate
    ):
        is_similar = similarity >= settings.threshold
        yield row, partners[is_similar], similarity[is_similar]


def _summarize_tile_links(settings: JaccardSettings, tile: pa.Table) -> dict:
    tile = tile.sort_by("node")
    adjacency = np.zeros((len(tile), len(tile)), bool)
    for row, partners, _ in _verify_candidates(settings, tile):
        adjacency[row, partners] = True
    return summarize_links(
        tile["node"].to_numpy(), tile["copies"].to_numpy(), adjacency
    )


def _list_pairs(settings: JaccardSettings, tile: pa.Table) -> dict:
    tile = tile.sort_by("node")
    nodes = tile["node"].to_numpy()
    rows, partners, similarities = zip(*_verify_candidates(settings, tile))
    return {
        "a": nodes[np.repeat(rows, list(map(len, partners)))],
        "b": nodes[np.concatenate(partners)],
        "jaccard": np.concatenate(similarities),
    }


def _to_byte_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    return flat_bytes(column.combine_chunks())[0].reshape(len(column), -1)
