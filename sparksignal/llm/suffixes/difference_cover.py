"""Distributed DC3 (difference cover) suffix sorting (Kärkkäinen and Sanders, 2003).

Positions 1 and 2 modulo 3 form the sample. The triples that start there are sorted and given lexicographic names by
rank. The names form a reduced text two thirds as long, whose suffixes are sorted recursively to rank the sampled
suffixes. Any two positions can be moved into the sample by a common shift of at most 2, so any two suffixes can be
compared using a few symbols and a rank, which lets the non-sampled suffixes be merged in.

Suffixes are ordered by their first ``depth`` symbols. The depth shrinks to a third at each level, so the recursion
ends after a few levels regardless of repeat length, and adjacent suffixes tie if and only if they share that prefix.
When only ties are needed, suffixes whose names already show them to be unique are discarded before the merges
(Dementiev et al., 2008).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sparksignal.llm.suffixes.ranking import (
    BlockResults,
    Block,
    SortKeys,
    find_ties,
    rank_records,
    read_blocks,
)
from sparksignal.llm.suffixes.records import (
    search_sorted_bounds,
    pack_matrix,
    extract_windows,
    concat_fields,
    sort_records,
)
from sparksignal.runtime import materialize, drop_materialized

# Up to this depth a prefix is no larger than a merge record, so prefixes are sorted directly.
_DIRECT_SORT_DEPTH = 7


@dataclass(frozen=True)
class BlockedText:
    """Text stored as rows of a ``block`` id, packed ``symbols`` of ``width`` bytes each, and a packed ``wanted`` mask.

    Only suffixes selected by the mask are sorted. Each block selects at least one, and contains the whole prefix of
    each. A task sorts about ``range_records`` records at a time. The intermediate ``tables`` backing the blocks are
    dropped after use.
    """

    blocks: DataFrame
    range_records: int
    width: int = 1
    tables: tuple[DataFrame, ...] = ()


def rank_suffixes(text: BlockedText, depth: int) -> BlockResults:
    """Return the inverse suffix array of the selected suffixes. Those with equal ``depth``-symbol prefixes tie."""
    return _sort_suffixes(_build_recursion_levels(text, depth), depth, rank_records)


def find_repeated_prefixes(text: BlockedText, depth: int) -> DataFrame:
    """Return a materialized ``answer`` per ``block``, flagging each selected suffix whose prefix another one shares."""

    def expand_tie_flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in read_blocks(batches):
            is_tied = np.zeros_like(block["wanted"])
            is_tied[block["sorted"] > 0] = block["answer"][:, 0]
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "answer": [pack_matrix(is_tied[block["wanted"] > 0, None])],
                }
            )

    levels = _prune_unique_suffixes(_build_recursion_levels(text, depth), depth)
    ties = _sort_suffixes(levels, depth, find_ties)
    masks_df = text.blocks.drop("symbols").join(
        levels[0].blocks.selectExpr("block", "wanted as sorted"), "block"
    )
    result_df = materialize(
        masks_df.join(ties.rows, "block").mapInArrow(
            expand_tie_flags, "block bigint, answer binary"
        )
    )
    drop_materialized(ties.table)
    return result_df


def sampling_period(depth: int) -> int:
    """Return the sampling period: positions that differ by a multiple of it are treated identically at every level."""
    return (
        1 if depth <= _DIRECT_SORT_DEPTH else 3 * sampling_period(_sample_depth(depth))
    )


def _sample_depth(depth: int) -> int:
    """Return the number of complete triples that fit within a prefix after any shift."""
    return (depth - 2) // 3


def _build_recursion_levels(text: BlockedText, depth: int) -> list[BlockedText]:
    """Return the text at each recursion level: the input, followed by each successive reduced text."""
    return (
        [text]
        if depth <= _DIRECT_SORT_DEPTH
        else [
            text,
            *_build_recursion_levels(_build_reduced_text(text), _sample_depth(depth)),
        ]
    )


def _sort_suffixes(
    levels: list[BlockedText],
    depth: int,
    sort_fn: Callable[[DataFrame, SortKeys, int], BlockResults],
) -> BlockResults:
    """Rank the sampled suffixes recursively using the deeper levels, then merge all suffixes of the first level."""
    text, *deeper_levels = levels
    if not deeper_levels:
        return sort_fn(text.blocks, PrefixKeys(depth), text.range_records)
    sample_ranks = _sort_suffixes(deeper_levels, _sample_depth(depth), rank_records)
    drop_materialized(*deeper_levels[0].tables)
    blocks_df = materialize(
        text.blocks.join(sample_ranks.rows.toDF("block", "sample_ranks"), "block")
    )
    drop_materialized(sample_ranks.table, *text.tables)
    merged = sort_fn(
        blocks_df,
        MergedSuffixKeys(depth, text.width, sample_ranks.width),
        text.range_records,
    )
    drop_materialized(blocks_df)
    return merged


def _build_reduced_text(text: BlockedText) -> BlockedText:
    """Build the next level's text: the lexicographic names of the triples at 1 modulo 3, followed by those at 2."""

    def reduce_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in read_blocks(batches):
            mask = _required_sample_mask(block["wanted"])
            positions = _sample_positions(len(block["wanted"]))
            names = (
                block["answer"]
                if "answer" in block
                else extract_windows(block["symbols"], positions, 3)
            )
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "symbols": [pack_matrix(names)],
                    "wanted": [pack_matrix(mask)],
                }
            )

    schema = "block bigint, symbols binary, wanted binary"
    if text.width == 1 and not text.tables:
        # Three bytes read as an integer already equal their rank among all possible triples, so no sort is needed.
        return BlockedText(
            text.blocks.mapInArrow(reduce_blocks, schema), text.range_records, width=3
        )
    triple_ranks = rank_records(text.blocks, SampledTripleKeys(), text.range_records)
    blocks_df = materialize(
        text.blocks.drop("symbols")
        .join(triple_ranks.rows, "block")
        .mapInArrow(reduce_blocks, schema)
    )
    drop_materialized(triple_ranks.table)
    return BlockedText(blocks_df, text.range_records, triple_ranks.width, (blocks_df,))


def _prune_unique_suffixes(levels: list[BlockedText], depth: int) -> list[BlockedText]:
    """Restrict each level's ``wanted`` mask to the suffixes that can still tie.

    Equal prefixes map through successive shifts to equal prefixes at the last level, so none of their names is unique.
    """
    if not levels[-1].tables:
        return levels
    mask_cols = [f"wanted{level}" for level in range(len(levels))]
    last_depth = reduce(
        lambda parent_depth, _: _sample_depth(parent_depth), levels[1:], depth
    )

    def prune_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, block in read_blocks(batches):
            candidates = block["wanted"] & _tie_candidate_mask(
                len(block["wanted"]), len(mask_cols) - 1, block["symbols"], last_depth
            )
            candidates[block["wanted"].argmax()] = 1
            masks = accumulate(
                mask_cols[1:],
                lambda parent_mask, _: _required_sample_mask(parent_mask),
                initial=candidates,
            )
            yield pa.record_batch(
                {"block": [block_id]}
                | {name: [pack_matrix(mask)] for name, mask in zip(mask_cols, masks)}
            )

    blocks_df = (
        levels[0].blocks.drop("symbols").join(levels[-1].blocks.drop("wanted"), "block")
    )
    pruned_df = materialize(
        blocks_df.mapInArrow(
            prune_masks,
            ", ".join(["block bigint", *map("{} binary".format, mask_cols)]),
        )
    )
    mask_dfs = [
        pruned_df.selectExpr("block", f"{name} as wanted") for name in mask_cols
    ]
    return [
        replace(text, blocks=text.blocks.drop("wanted").join(mask_df, "block"))
        for text, mask_df in zip(levels, mask_dfs)
    ]


def _tie_candidate_mask(
    length: int, remaining_levels: int, last_level_names: np.ndarray, last_depth: int
) -> np.ndarray:
    """Return a mask of positions that shift to ``last_depth`` consecutive non-unique names (those with odd values)."""
    if not remaining_levels:
        is_duplicate = np.pad(last_level_names[:, -1] & 1, (0, last_depth))
        return np.bitwise_and.reduce(
            [is_duplicate[offset : offset + length] for offset in range(last_depth)]
        )[:, None]
    sample_mask = _tie_candidate_mask(
        2 * (length // 3 + 1), remaining_levels - 1, last_level_names, last_depth
    ).reshape(2, -1)
    mask = np.pad(sample_mask, ((1, 0), (0, 1))).T.ravel()
    return (mask[:-2] | mask[1:-1] | mask[2:])[:length, None]


def _sample_positions(length: int) -> np.ndarray:
    base_positions = 3 * np.arange(length // 3 + 1)
    return np.concatenate([base_positions + 1, base_positions + 2])


def _required_sample_mask(mask: np.ndarray) -> np.ndarray:
    """Return a mask of the sampled positions reachable by shifting a selected position."""
    padded = np.pad(mask[:, 0], (2, 3))
    reachable = padded[2:] | padded[1:-1] | padded[:-2]
    return np.concatenate(
        [reachable[residue::3][: len(mask) // 3 + 1] for residue in (1, 2)]
    )[:, None]


def _quantile_bounds(sorted_records: np.ndarray, num_ranges: int) -> np.ndarray:
    return sorted_records[np.arange(1, num_ranges) * len(sorted_records) // num_ranges]


@dataclass(frozen=True)
class PrefixKeys:
    """:class:`SortKeys` built from the first ``depth`` symbols of each selected suffix."""

    depth: int

    def places(self, block: Block) -> np.ndarray:
        return np.flatnonzero(block["wanted"].view(bool))

    def records(self, block: Block, positions: np.ndarray) -> np.ndarray:
        return extract_windows(block["symbols"], positions, self.depth)

    def ranks(self, records: np.ndarray) -> np.ndarray:
        order, sorted_ranks = sort_records(records)
        ranks = np.empty_like(order)
        ranks[order] = sorted_ranks
        return ranks

    def bounds(self, sample: np.ndarray, num_ranges: int) -> np.ndarray:
        return _quantile_bounds(sample[np.argsort(self.ranks(sample))], num_ranges)

    def ranges(self, records: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return search_sorted_bounds(bounds, records)


@dataclass(frozen=True)
class SampledTripleKeys(PrefixKeys):
    """:class:`SortKeys` built from the three symbols at each sampled position."""

    depth: int = 3

    def places(self, block: Block) -> np.ndarray:
        return _sample_positions(len(block["symbols"]))


@dataclass(frozen=True)
class MergedSuffixKeys(PrefixKeys):
    """:class:`SortKeys` that order all selected suffixes, sampled or not, using the sample ranks.

    A record holds the position's residue modulo 3, its first two symbols, the ranks at the next positions with
    residues 1 and 2, and the trailing symbols of the prefix, which an unshifted rank doesn't cover.
    """

    symbol_width: int
    rank_width: int

    def records(self, block: Block, positions: np.ndarray) -> np.ndarray:
        symbols = block["symbols"]
        ranks = block["sample_ranks"]
        covered_length = 3 * _sample_depth(self.depth)
        triple_indices = positions // 3
        residues = (positions - 3 * triple_indices).astype(np.uint8)
        rank_indices = (
            np.cumsum(_required_sample_mask(block["wanted"]), dtype=np.int64) - 1
        )
        fields = [
            residues[:, None],
            extract_windows(symbols, positions, 2),
            extract_windows(ranks, rank_indices[triple_indices + (residues == 2)], 1),
            extract_windows(
                ranks, rank_indices[triple_indices + len(rank_indices) // 2], 1
            ),
            extract_windows(
                symbols, positions + covered_length, self.depth - covered_length
            ),
        ]
        return concat_fields(fields)

    def ranks(self, records: np.ndarray) -> np.ndarray:
        """Rank suffixes by merging each residue class with the next, counting the smaller suffixes in all three."""
        group_indices = [
            np.flatnonzero(records[:, 0] == residue) for residue in range(3)
        ]
        groups = [records.take(indices, axis=0) for indices in group_indices]
        ranks = np.zeros(len(records), np.int64)
        for residue, next_residue in ((0, 1), (1, 2), (2, 0)):
            shift = _common_shift(residue, next_residue)
            keys = [
                self._key(groups[side], side, shift) for side in (residue, next_residue)
            ]
            order, sorted_ranks = sort_records(np.concatenate(keys))
            is_left = order < len(group_indices[residue])
            left_ranks = (np.cumsum(is_left) - is_left)[sorted_ranks]
            ranks[
                np.append(group_indices[residue], group_indices[next_residue])[order]
            ] += np.where(is_left, sorted_ranks, left_ranks)
        return ranks

    def bounds(self, sample: np.ndarray, num_ranges: int) -> np.ndarray:
        """Choose range bounds from a single residue class, so that one search finds a record's range."""
        return super().bounds(
            sample[sample[:, 0] == np.bincount(sample[:, 0]).argmax()], num_ranges
        )

    def ranges(self, records: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        range_ids = np.empty(len(records), np.int64)
        bounds_residue = int(bounds[0, 0])
        for residue in range(3):
            indices = np.flatnonzero(records[:, 0] == residue)
            shift = _common_shift(residue, bounds_residue)
            keys = self._key(records.take(indices, axis=0), residue, shift)
            range_ids[indices] = super().ranges(
                keys, self._key(bounds, bounds_residue, shift)
            )
        return range_ids

    def _key(self, records: np.ndarray, residue: int, shift: int) -> np.ndarray:
        """Build the sort key: the symbols before the shifted position, its sample rank, and the trailing symbols."""
        shift_bytes = shift * self.symbol_width
        ranks_start = 1 + 2 * self.symbol_width
        rank_offset = ranks_start + ((residue + shift) % 3 - 1) * self.rank_width
        head = records[:, 1 : 1 + shift_bytes]
        tail = records[:, ranks_start + 2 * self.rank_width + shift_bytes :]
        return concat_fields(
            [head, records[:, rank_offset : rank_offset + self.rank_width], tail]
        )


def _common_shift(left_residue: int, right_residue: int) -> int:
    """Return the smallest shift that moves positions with both residues into the sample."""
    return next(
        shift
        for shift in range(3)
        if (left_residue + shift) % 3 and (right_residue + shift) % 3
    )
