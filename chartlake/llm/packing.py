"""Best-two-fit bin packing of documents into fixed-capacity training sequences.

Best-two-fit (Friesen and Langston, 1991) fills one sequence at a time with the longest pieces that
fit. It then replaces the shortest piece with two unpacked pieces if that leaves less unused space.

Pieces of equal length are interchangeable, so the whole corpus is planned from its length
histogram, as layouts with repeat counts. The sizes of the histogram and the plan depend only on the
capacity. Spark then numbers the pieces by length and joins each to its placement.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.tokens import ID_TYPE, binary_array, encoder_for, read_tokenizer
from chartlake.llm.workers import prepare_workers, text_bytes
from chartlake.operators.frames import literal_frame
from chartlake.operators.numbering import number_all
from chartlake.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = (
    "length bigint, first_position bigint, last_position bigint, "
    "per_sequence bigint, first_sequence bigint, first_offset bigint"
)


@dataclass(frozen=True)
class Layout:
    """A pattern of piece ``lengths``, longest first, repeated ``sequences`` times."""

    lengths: tuple[int, ...]
    sequences: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize documents (``doc_id, text``), append EOS, and split those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32 token ids). All pieces except a document's last are full.

    Each row is a separate document, even if it is a duplicate or has a null id; other columns are
    ignored. Null or empty text produces one piece containing only ``eos_token_id``.
    """
    tokenizer_definition = read_tokenizer(tokenizer_file)
    prepare_workers(docs.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, doc_offsets = encoder_for(tokenizer_definition).encode(
                batch["text"], eos_token_id
            )
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
            )
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": binary_array(ids, piece_offsets * ID_TYPE.itemsize).cast(
                        pa.binary()
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of equal length are
    placed in id order. Other columns are passed through and do not affect the ordering; existing
    ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError`` unless every length
    is between 1 and ``capacity``.
    """
    materialized = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("serial"), F.struct("*").alias("row")
        )
    )
    sort_keys = materialized.select("row.length", "row.doc_id", "row.piece", "serial")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(sort_keys.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} piece(s) have no length from 1 to {capacity}"
        )

    plan = list(_iter_placements(plan_layouts(histogram, capacity), histogram))
    placements = literal_frame(pieces.sparkSession, plan, _PLACEMENT_SCHEMA)
    assignments = (
        number_all(sort_keys, sort_keys.columns)
        .join(F.broadcast(placements), "length")
        .filter("position BETWEEN first_position AND last_position")
        .selectExpr(
            "serial",
            "first_sequence + (position - first_position) div per_sequence AS sequence_id",
            "first_offset + (position - first_position) % per_sequence * length AS offset",
        )
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    row = row.withField("offset", F.col("offset"))
    return (
        materialized.join(assignments, "serial")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per ``sequence_id``.

    Each row has the sequence's ``length`` and ``ids``, and its pieces' ``doc_ids`` and ``offsets``.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(F.sum("length"), pieces)
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return grouped.toDF("sequence_id", "length", "pieces").select(
        "sequence_id",
        "length",
        token_ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Compute best-two-fit layouts from a histogram of piece lengths.

    Each layout is repeated until too few pieces of one of its lengths remain, so the number of
    layouts is at most a small multiple of the capacity, regardless of the number of pieces.
    """
    remaining_counts = np.zeros(capacity + 1, np.int64)
    remaining_counts[list(histogram)] = list(histogram.values())
    layouts = []
    while remaining_counts.any():
        lengths = _fill_sequence(remaining_counts.copy(), capacity)
        required_counts = np.bincount(lengths, minlength=len(remaining_counts))
        num_sequences = int(
            np.min(remaining_counts[lengths] // required_counts[lengths])
        )
        remaining_counts -= num_sequences * required_counts
        layouts.append(Layout(tuple(sorted(lengths, reverse=True)), num_sequences))
    return layouts


def _fill_sequence(remaining_counts: np.ndarray, capacity: int) -> list[int]:
    lengths, free_space = [], capacity
    while len(candidate_lengths := np.flatnonzero(remaining_counts[: free_space + 1])):
        longest = int(candidate_lengths[-1])
        count = min(int(remaining_counts[longest]), free_space // longest)
        lengths += [longest] * count
        remaining_counts[longest] -= count
        free_space -= longest * count
    if free_space and len(lengths) > 1:
        pair = _find_best_fit_pair(remaining_counts, free_space + lengths[-1])
        if sum(pair) > lengths[-1]:
            lengths[-1:] = pair
    return lengths


def _find_best_fit_pair(
    remaining_counts: np.ndarray, free_space: int
) -> tuple[int, ...]:
    """Return the two remaining lengths that best fill ``free_space``, or ``()`` if no pair fits.

    Ties go to the most balanced pair, which saves short pieces for later gaps.
    """
    lengths = np.flatnonzero(remaining_counts[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    is_feasible = (longer > shorter) | (remaining_counts[shorter] > 1)
    if not is_feasible.any():
        return ()
    shorter = shorter[is_feasible]
    longer = longer[is_feasible]
    best_index = np.argmax((shorter + longer) * free_space + shorter)
    return int(longer[best_index]), int(shorter[best_index])


def _iter_placements(
    layouts: list[Layout], histogram: Mapping[int, int]
) -> Iterator[tuple]:
    """Yield rows mapping ranges of piece positions (1-based, in length order) to layout slots."""
    lengths = sorted(histogram)
    next_position = dict(
        zip(lengths, accumulate((histogram[n] for n in lengths), initial=1))
    )
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, count in Counter(layout.lengths).items():
            first_position = next_position[length]
            next_position[length] += count * layout.sequences
            yield length, first_position, next_position[
                length
            ] - 1, count, first_sequence, offset
            offset += length * count
        first_sequence += layout.sequences
