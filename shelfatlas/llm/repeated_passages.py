"""Exact substring deduplication across documents, using suffix arrays over shards of the corpus.

A *window* is a substring of the minimum length. A corpus does not fit in one suffix array, so windows are
partitioned such that equal windows are always compared:

1. The documents are shuffled once, into blocks. Each window gets an *anchor* (a minimizer), the minimum hash of
   its shorter substrings. Equal windows have equal anchors, and about a dozen adjacent windows share one.
2. Anchors are counted across the corpus. A window whose anchor occurs once cannot be a duplicate and is skipped.
3. The remaining windows are extracted and partitioned by their anchor's *home*, the hashed id of one text segment
   that contains it. The windows of a copied span have the same home, so they are shuffled as one passage.
4. A suffix array is built for each shard of passages. The common prefixes derived from its Burrows-Wheeler
   transform group equal windows, and those outside the group's first document are marked as duplicates.
5. The duplicate spans are cogrouped with their blocks and removed.

Hashes only determine where bytes are compared, so a collision costs time but never changes the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfatlas.functions.arrays import concat_ranges
from shelfatlas.llm.batches import flatten, run_start_mask, mix_hashes, encode_utf8
from shelfatlas.llm.burrows_wheeler import min_label_per_substring
from shelfatlas.llm.text_blocks import AnchorRuns, TextBlock
from shelfatlas.settings import SHUFFLE_PARTITIONS

# A home can receive every copy of its roughly 100 anchors, and a shard needs about 100 bytes of memory per input byte.
_PIECE_BYTES = 1024

_HALF_WORD_BITS = np.uint64(32)

# Distinct anchors per (bucket, block). An anchor consists of its bucket and a 32-bit code.
_ANCHORS_SCHEMA = (
    "bucket bigint, block bigint, codes array<int>, homes array<int>, counts array<int>"
)

# Spans of a block's text. A null passage marks a confirmed duplicate; the other spans are unresolved.
_PASSAGES_SCHEMA = "route bigint, salted boolean, doc_id bigint, block bigint, start bigint, end bigint, passage binary"

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Partition sizes and skew thresholds. These settings do not affect the result.

    An anchor that occurs more than ``home_copies`` times is a hot key and gets its own partition key (``route``).
    Above ``route_copies`` that key is salted: each salt is matched separately, then the first occurrences are
    compared across salts. This keeps shard size from growing with the number of copies.
    """

    block_bytes: int = 6 << 20
    shard_bytes: int = 1 << 18
    home_copies: int = 128
    route_copies: int = 8192


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, unmodified. Returns one row per input row: ``doc_id``, ``n_bytes``, the
    maximal removed ``spans`` (``start``, exclusive ``end``), and the ``kept`` bytes. ``kept`` is binary because a
    span may end inside a multi-byte character.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id, are retained.
    Null ids sort last. Texts are never truncated, other columns are ignored, and empty input returns an empty
    result.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2.")
    texts = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), encode_utf8(text).alias("data")
    )
    n_bytes = texts.agg(F.sum(F.length("data"))).first()[0] or 0
    n_partitions = SHUFFLE_PARTITIONS.value(docs.sparkSession)
    n_blocks = max(math.ceil(n_bytes / sharding.block_bytes), n_partitions)
    steps = _ExecutorSteps(min_length, n_blocks, sharding)

    # All three consumers of the blocks reuse the same shuffle.
    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "data"), F.lit(n_blocks))
    ).groupBy("block")
    anchors = blocks.applyInArrow(
        lambda rows: steps.list_anchors(rows), _ANCHORS_SCHEMA
    )
    shared_anchors = anchors.groupBy("bucket").applyInArrow(
        _find_shared_anchors, _ANCHORS_SCHEMA
    )
    passages = blocks.cogroup(shared_anchors.groupBy("block")).applyInArrow(
        lambda rows, block_anchors: steps.cut_passages(rows, block_anchors),
        _PASSAGES_SCHEMA,
    )
    matched = (
        passages.repartition(n_partitions, "route")
        .sortWithinPartitions("route")
        .mapInArrow(steps.match, _PASSAGES_SCHEMA)
    )
    repeats = _merge_salted_parts(matched, min_length)
    return blocks.cogroup(repeats.groupBy("block")).applyInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _ExecutorSteps:
    """Executor-side steps that depend on the job's parameters."""

    length: int
    n_buckets: int
    sharding: ShardingConfig

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Return a block's distinct anchors, each with its count and minimum home within the block."""
        block_id = rows["block"][0].as_py()
        runs, weights = self._runs(TextBlock(rows))
        homes = mix_hashes(
            (runs.start // _PIECE_BYTES + (block_id << 32)).astype(np.uint64)
        ).astype(np.int32)
        order = np.argsort(runs.anchor)
        group_starts = np.flatnonzero(run_start_mask(runs.anchor[order]))
        anchors = runs.anchor[order[group_starts]]
        buckets, offsets = np.unique(anchors >> _HALF_WORD_BITS, return_index=True)
        return _pack_anchor_lists(
            buckets.astype(np.int64),
            np.full(len(buckets), block_id),
            np.append(offsets, len(anchors)),
            codes=anchors,
            homes=np.minimum.reduceat(homes[order], group_starts),
            counts=np.add.reduceat(weights[order], group_starts),
        )

    def cut_passages(self, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract a block's windows with shared anchors, merging adjacent ones with the same route into passages."""
        block_id = rows["block"][0].as_py()
        block = TextBlock(rows)
        shared_anchors = shared_anchors.sort_by("bucket")
        codes, homes, counts = _flatten_anchor_lists(shared_anchors)
        buckets = np.repeat(
            shared_anchors["bucket"].to_numpy(),
            pc.list_value_length(shared_anchors["codes"]).to_numpy(),
        )
        anchors = buckets.astype(np.uint64) << _HALF_WORD_BITS | codes.astype(np.uint32)

        runs, _ = self._runs(block)
        lookup_idx = (
            pc.index_in(runs.anchor, pa.array(anchors)).fill_null(-1).to_numpy()
        )
        start, n_windows, anchor_idx = (
            values[lookup_idx >= 0]
            for values in (runs.start, runs.n_windows, lookup_idx)
        )
        n_salts = -(-counts[anchor_idx] // self.sharding.route_copies)
        salt = mix_hashes(
            (start + (block_id << 32)).astype(np.uint64)
        ) % n_salts.astype(np.uint64)
        hot_key_route = (mix_hashes(anchors[anchor_idx]) + salt).astype(np.int64)
        is_hot_key = counts[anchor_idx] > self.sharding.home_copies
        route = np.where(is_hot_key, hot_key_route, homes[anchor_idx])

        is_passage_start = run_start_mask(route) | (
            start != np.roll(start + n_windows, 1)
        )
        start, end = (
            start[is_passage_start],
            (start + n_windows + self.length - 1)[np.roll(is_passage_start, -1)],
        )
        passages = {
            "route": route[is_passage_start],
            "salted": (is_hot_key & (n_salts > 1))[is_passage_start],
            "doc_id": block.doc_id_at(start),
            "block": np.full(len(start), block_id),
            "start": start,
            "end": end,
            "passage": block.cut(start, end),
        }
        return _mark_duplicate_passages(pa.table(passages))

    def match(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans, plus first occurrences within salted routes. Input must be sorted by route."""
        for shard in _iter_shards(batches, self.sharding.shard_bytes):
            shard = _mark_duplicate_passages(shard)
            yield from shard.filter(shard["passage"].is_null()).to_batches()
            if len(unresolved := shard.drop_null()):
                yield from self._match_shard(unresolved).to_batches()

    def _match_shard(self, shard: pa.Table) -> pa.Table:
        text, bounds = flatten(shard["passage"])
        is_window = np.zeros(len(text), bool)
        is_window[concat_ranges(bounds[:-1], np.diff(bounds) - self.length + 1)] = True
        doc_ids = np.where(
            is_window,
            np.repeat(shard["doc_id"].to_numpy(), np.diff(bounds)),
            np.iinfo(np.int64).max,
        )
        is_duplicate = doc_ids > min_label_per_substring(text, doc_ids, self.length)
        is_salted = np.repeat(shard["salted"].to_numpy(), np.diff(bounds))

        def build_spans(window_mask: np.ndarray, unresolved: bool) -> pa.Table:
            run_start, run_end = (
                np.flatnonzero(np.diff(window_mask, prepend=False)).reshape(-1, 2).T
            )
            row_idx = np.searchsorted(bounds, run_start, "right") - 1
            end = run_end + self.length - 1
            shift = shard["start"].to_numpy()[row_idx] - bounds[row_idx]
            content = (
                [text[a:b].tobytes() for a, b in zip(run_start, end)]
                if unresolved
                else [None] * len(row_idx)
            )
            return _replace(
                shard.take(row_idx),
                start=run_start + shift,
                end=end + shift,
                passage=content,
            )

        duplicate_mask = is_window & is_duplicate
        salted_first_mask = is_window & ~is_duplicate & is_salted
        return pa.concat_tables(
            [
                build_spans(duplicate_mask, unresolved=False),
                build_spans(salted_first_mask, unresolved=True),
            ]
        )

    def _runs(self, block: TextBlock) -> tuple[AnchorRuns, np.ndarray]:
        """Return the block's anchor runs and a lower bound on the anchor's occurrence count in each run."""
        anchor_length = math.ceil(0.6 * self.length)
        runs = block.runs(self.length, anchor_length)
        weights = -(-runs.n_windows // (self.length - anchor_length + 1))
        return (
            runs._replace(anchor=runs.anchor % np.uint64(self.n_buckets << 32)),
            weights,
        )


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return each block's anchors that occur more than once in the corpus, with their homes and total counts."""
    codes, homes, counts = _flatten_anchor_lists(bucket)
    order = np.argsort(codes)
    is_group_start = run_start_mask(codes[order])
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    totals = np.add.reduceat(counts[order], group_starts, dtype=np.int64).clip(
        max=np.iinfo(np.int32).max
    )
    shared_idx = np.flatnonzero(totals[group_ids] > 1)
    offsets = np.append(0, np.cumsum(pc.list_value_length(bucket["codes"]).to_numpy()))
    anchor_lists = _pack_anchor_lists(
        bucket["bucket"],
        bucket["block"],
        np.searchsorted(shared_idx, offsets),
        codes=codes[shared_idx],
        homes=np.minimum.reduceat(homes[order], group_starts)[group_ids[shared_idx]],
        counts=totals[group_ids[shared_idx]],
    )
    return anchor_lists.filter(
        pc.greater(pc.list_value_length(anchor_lists["codes"]), 0)
    )


def _pack_anchor_lists(
    buckets, blocks, offsets: np.ndarray, **flat_columns: np.ndarray
) -> pa.Table:
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values.astype(np.int32))
        for name, values in flat_columns.items()
    }
    return pa.table({"bucket": buckets, "block": blocks, **list_columns})


def _flatten_anchor_lists(anchor_lists: pa.Table) -> list[np.ndarray]:
    return [
        pc.list_flatten(anchor_lists[name]).to_numpy()
        for name in ("codes", "homes", "counts")
    ]


def _replace(rows: pa.Table, **columns) -> pa.Table:
    return pa.table(
        {name: columns.get(name, rows[name]) for name in rows.column_names}, rows.schema
    )


def _mark_duplicate_passages(passages: pa.Table) -> pa.Table:
    """Null out exact duplicates of an earlier document's passages, so only one copy is shuffled and sorted."""
    content = passages["passage"].combine_chunks()
    content_ids = content.dictionary_encode(null_encoding="encode").indices.to_numpy()
    doc_ids = passages["doc_id"].to_numpy()
    min_doc_ids = np.full(len(passages), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[content_ids]
    route = np.where(is_duplicate, doc_ids, passages["route"].to_numpy())
    return _replace(
        passages, route=route, passage=pc.if_else(is_duplicate, None, content)
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by route into tables of about ``shard_bytes``, without splitting a route."""
    pending: list[pa.Table] = []
    for batch in batches:
        rows = pa.concat_tables([*pending, pa.Table.from_batches([batch])])
        sizes = pc.binary_length(rows["passage"]).fill_null(1).to_numpy()
        route_starts = np.flatnonzero(run_start_mask(rows["route"].to_numpy()))
        shard_starts = route_starts[
            run_start_mask((np.cumsum(sizes) - sizes)[route_starts] // shard_bytes)
        ]
        yield from (rows[start:end] for start, end in pairwise(shard_starts))
        pending = [rows[shard_starts[-1] :]]
    yield from pending


def _merge_salted_parts(matched: DataFrame, length: int) -> DataFrame:
    """Return all duplicate spans: those found within shards, plus windows that are first for a salt but not globally."""
    is_unresolved = F.col("passage").isNotNull()
    offsets = F.sequence(F.lit(0), F.coalesce(F.length("passage") - length, F.lit(0)))
    windows = matched.withColumn("offset", F.explode(offsets)).select(
        "doc_id",
        "block",
        (F.col("start") + F.col("offset")).alias("start"),
        F.when(is_unresolved, F.col("start") + F.col("offset") + length)
        .otherwise(F.col("end"))
        .alias("end"),
        F.substring("passage", F.col("offset") + 1, length).alias("content"),
        F.when(~is_unresolved, F.xxhash64("block", "start")).alias("settled"),
    )
    first_doc = F.min("doc_id").over(Window.partitionBy("content", "settled"))
    repeats = windows.withColumn("first_doc", first_doc).filter(
        "settled IS NOT NULL OR doc_id > first_doc"
    )
    return repeats.select("block", "start", "end")


def _remove_spans(rows: pa.Table, repeats: pa.Table) -> pa.Table:
    return TextBlock(rows).without(
        repeats["start"].to_numpy(), repeats["end"].to_numpy()
    )
