"""Tests that token IDs match the reference tokenizer and round-trip through files and packing."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, normalizers

from chartlake.llm.packing import (
    Layout,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_layouts,
)
from chartlake.llm.queries import (
    FILE_TOKENIZER,
    PACKING_TOKENIZER,
    packed_pieces,
    token_file_index,
)
from chartlake.llm.token_files import read_token_files, write_token_files
from chartlake.llm.tokens import Encoder, tokenizer_path
from tests.llm.support import (
    row_counts,
    documents,
    make_df,
    random_text,
    read_table_rows,
)
from tests.support.results import get_physical_plan

FRAGMENTS = [
    *"  \n\t\r\x1c\x85\xa0\u2003\u3000\u0301aZ7é.,Σ世😀<",
    "'s",
    " the",
    "<|endoftext|>",
]
EDGE_CASE_DOCUMENTS = [
    (7, "seven"),
    (7, "seven"),
    (None, "no id"),
    (3, None),
    (-1, ""),
    (5, random_text(random.Random(1), 30_000)),
    *((doc_id, f"text {'é ' * doc_id}") for doc_id in range(100, 10, -1)),
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name):
    return Encoder(tokenizer(name))


def ids_of(text, name):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("name", [FILE_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    batch = pa.array([b"left out", *(text.encode() for text in texts)])[1:]
    ids, offsets = encoder(name).encode(batch, 0)
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]
    assert actual == [ids_of(text, name) for text in texts]


@pytest.mark.parametrize("remembered_words", [1, 8, 200])
def test_full_cache_and_hash_collisions_do_not_change_token_ids(remembered_words):
    rng = random.Random(remembered_words)
    small_cache_encoder = Encoder(tokenizer(FILE_TOKENIZER), remembered_words)
    words = [
        "".join(rng.choices("ab\0é世", k=rng.randrange(1, 60))) for _ in range(400)
    ]
    for _ in range(50):
        text = " ".join(rng.choices(words, k=100))
        ids, _ = small_cache_encoder.encode(pa.array([text.encode()]), 0)
        assert ids.tolist() == ids_of(text, FILE_TOKENIZER)


def test_prepend_normalizer_falls_back_to_full_text_encoding():
    prefix_tokenizer = Tokenizer.from_file(tokenizer_path(FILE_TOKENIZER))
    prefix_tokenizer.normalizer = normalizers.Prepend("_")
    ids, _ = Encoder(prefix_tokenizer).encode(pa.array([b"two words"]), 0)
    assert ids.tolist() == [*prefix_tokenizer.encode("two words").ids, 0]


def test_token_files_store_edge_case_rows_in_order(spark, tmp_path, as_if_large):
    path = str(tmp_path / "corpus")
    docs = documents(spark, EDGE_CASE_DOCUMENTS, "ids", "shard")
    write_token_files(docs, path, tokenizer_path(FILE_TOKENIZER))
    sorted_docs = sorted(EDGE_CASE_DOCUMENTS, key=lambda doc: (doc[0] is None, doc[0]))
    ids_per_doc = [ids_of(text, FILE_TOKENIZER) for _, text in sorted_docs]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc[0], start, len(ids), ids)
        for doc, start, ids in zip(sorted_docs, starts, ids_per_doc)
    ]
    stored_df = read_token_files(spark, path)
    assert list(map(tuple, stored_df.orderBy("start").collect())) == expected

    files = sorted((tmp_path / "corpus" / "tokens").glob("*.orc"))
    assert len(files) == 3
    assert [
        ids for file in files for ids in pyarrow.orc.read_table(file)["ids"].to_pylist()
    ] == ids_per_doc
    assert "EqualTo(doc_id,50)" in get_physical_plan(stored_df.filter("doc_id = 50"))
    with pytest.raises(AnalysisException):
        write_token_files(docs, path, tokenizer_path(FILE_TOKENIZER))


def test_token_files_have_stripes_with_indexes_and_bloom_filters(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.shuffle.partitions", 1)
    rng = random.Random(2)
    docs = documents(spark, [(doc_id, random_text(rng, 60)) for doc_id in range(3_000)])
    write_token_files(
        docs, str(tmp_path), tokenizer_path(FILE_TOKENIZER), stripe_bytes=64 * 1024
    )
    (file,) = (tmp_path / "tokens").glob("*.orc")
    assert pyarrow.orc.ORCFile(file).nstripes > 1
    assert pyarrow.orc.ORCFile(file).row_index_stride == 1_000

    orc = spark._jvm.org.apache.orc.OrcFile
    hadoop = spark._jvm.org.apache.hadoop
    options = orc.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc.createReader(hadoop.fs.Path(str(file)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert "BLOOM_FILTER_UTF8\n  column: 1\n" in footer and "DIRECT_V2" in footer


def test_token_file_index_covers_every_document(spark, sample_data):
    docs = sorted(
        read_table_rows(sample_data / "sf0.001", "documents", "doc_id", "text")
    )
    ids_per_doc = [ids_of(text, FILE_TOKENIZER) for _, text in docs]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc[0], start, len(ids), checksum(ids))
        for doc, start, ids in zip(docs, starts, ids_per_doc)
    ]
    assert row_counts(
        token_file_index(spark, str(sample_data / "sf0.001")), "*"
    ) == Counter(expected)


def test_planner_swaps_shortest_piece_for_better_fitting_pair():
    # Greedy longest-first packing alone would give (5, 4), (4, 3, 2) and (2).
    layouts = plan_layouts({5: 1, 4: 2, 3: 1, 2: 2}, 10)
    assert layouts == [Layout((5, 3, 2), 1), Layout((4, 4, 2), 1)]
    assert plan_layouts({7: 1, 5: 2}, 10) == [Layout((7,), 1), Layout((5, 5), 1)]


@settings(deadline=None, database=None)
@given(
    histogram=st.dictionaries(
        st.integers(1, 40), st.integers(1, 4) | st.integers(1, 10**12)
    )
)
def test_planner_assigns_all_pieces_with_bounded_layout_count(histogram):
    layouts = plan_layouts(histogram, 40)
    assigned_counts = Counter()
    for layout in layouts:
        assert sum(layout.lengths) <= 40
        for length in layout.lengths:
            assigned_counts[length] += layout.sequences
    assert assigned_counts == histogram and len(layouts) <= 3 * 40
    assert sum(layout.sequences for layout in layouts if sum(layout.lengths) <= 20) <= 1


def test_documents_round_trip_through_packed_sequences(spark, as_if_large):
    docs = documents(spark, EDGE_CASE_DOCUMENTS, "length", "ids")
    pieces_df = tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER), capacity=64)
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'old' AS offset", "'own' AS serial"), capacity=64
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert all(len(row.ids) == 4 * row.length <= 4 * 64 for row in sequences.values())

    actual = Counter()
    for row in packed_df.collect():
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")[row.offset :][
            : row.length
        ]
        actual[row.doc_id, row.piece, row.start, row.serial, *ids.tolist()] += 1
    expected = Counter(
        (doc_id, start // 64, start, "own", *ids[start : start + 64])
        for doc_id, text in EDGE_CASE_DOCUMENTS
        for ids in [ids_of(text, PACKING_TOKENIZER)]
        for start in range(0, len(ids), 64)
    )
    assert actual == expected


def test_sample_corpus_packs_contiguously_with_high_utilization(spark, sample_data):
    pieces = (
        packed_pieces(spark, str(sample_data / "sf0.01")).orderBy("offset").collect()
    )
    expected = {
        (doc_id, start): checksum(ids[start : start + 2048])
        for doc_id, text in read_table_rows(
            sample_data / "sf0.01", "documents", "doc_id", "text"
        )
        for ids in [ids_of(text, PACKING_TOKENIZER)]
        for start in range(0, len(ids), 2048)
    }
    assert {(row.doc_id, row.start): row.ids_crc32 for row in pieces} == expected
    seq_lengths = defaultdict(int)
    for row in pieces:
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) == 2048 and sum(
        seq_lengths.values()
    ) >= 0.995 * 2048 * len(seq_lengths)


def test_rejects_oversized_and_null_length_pieces(spark):
    pieces_df = make_df(
        spark, [(1, 0, 9), (2, 0, None)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(ValueError, match="2 piece"):
        pack_pieces(pieces_df, capacity=8)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path(FILE_TOKENIZER)
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert packed_pieces(spark, str(tmp_path), documents(spark, [])).count() == 0
