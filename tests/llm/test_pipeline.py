"""End-to-end tests for the corpus pipeline stages."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chartlake.llm.packing import assemble_sequences
from chartlake.llm.queries import PACKING_TOKENIZER
from chartlake.llm.tables import read_table
from chartlake.llm.tokens import ID_TYPE, tokenizer_path
from chartlake.sources.scratch import materialize
from tests.llm.support import documents, random_text, read_table_rows


def test_each_stage_filters_only_expected_documents(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    quality = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    samples = read_table_rows(data_dir, "documents", "doc_id", "lang", "text")
    quality_texts = [
        text for doc_id, lang, text in samples if quality.get(doc_id) and lang == "en"
    ]
    words = " ".join(quality_texts).split()
    rng = random.Random(1)
    first, second, third, fourth, shared_line = (
        " ".join(rng.choices(words, k=300)) for _ in range(5)
    )
    long_text = " ".join(rng.choices(words, k=30_000))
    benchmark_text = max(
        (text for (text,) in read_table_rows(data_dir, "benchmark", "text")), key=len
    )
    rows = [
        (1, f"{first}\n{shared_line}"),
        (2, f"{shared_line}\n{second}"),
        (2, f"{shared_line}\n{second}"),
        (3, long_text),
        (4, f"{long_text} more"),
        (5, f"{third} {benchmark_text}"),
        (6, "$$$ ".join(words[:200])),
        (7, ""),
        (8, None),
        (None, fourth),
    ]
    docs = documents(spark, rows, "score").withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    columns, ids_per_stage = docs.columns, []
    *filters, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, str(data_dir)))
        assert docs.columns == columns
        ids_per_stage.append(
            sorted(doc_id or 0 for (doc_id,) in docs.select("doc_id").collect())
        )
    readable_ids = [0, 1, 2, 2, 3, 4, 5]
    assert ids_per_stage == [readable_ids, readable_ids, [0, 1, 2, 3, 5], [0, 1, 2, 3]]
    assert docs.filter("doc_id = 2").select("text", "n_chars").first() == (
        second,
        len(second),
    )
    assert {row.doc_id for row in pack(spark, docs, str(data_dir)).collect()} == {
        None,
        1,
        2,
        3,
    }


def test_packing_stage_preserves_all_token_ids(spark):
    texts = [
        random_text(random.Random(num_words), num_words)
        for num_words in (5, 300, 3_000)
    ]
    _, pack = corpus_pipeline.STAGES[-1]
    packed_df = pack(spark, documents(spark, enumerate(texts)), "")
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
    ids = b"".join(
        piece.ids for piece in packed_df.orderBy("doc_id", "piece").collect()
    )
    assert np.frombuffer(ids, ID_TYPE).tolist() == [
        id for encoding in encodings for id in [*encoding.ids, 0]
    ]
    assert sum(len(row.ids) for row in assemble_sequences(packed_df).collect()) == len(
        ids
    )


def test_empty_tables_pass_through_all_stages(spark, sample_data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = read_table(spark, str(sample_data / "sf0.001"), name)
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_interrupted_build_resumes_and_matches_run_output(
    spark, sample_data, tmp_path, monkeypatch, capsys
):
    def interrupt(*_):
        raise InterruptedError

    data_dir = str(sample_data / "sf0.001")
    output_dir = str(tmp_path / "my corpus")
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    original_stages = corpus_pipeline.STAGES
    failing_stages = [(name, interrupt) for name, _ in original_stages]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:2] + failing_stages[2:]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.build_corpus(spark, data_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:2] + original_stages[2:]
    )
    tables = corpus_pipeline.build_corpus(spark, data_dir, output_dir)

    sequences = dict(tables.read("sequences").select("sequence_id", "ids").collect())
    assert (
        sum(map(len, sequences.values()))
        == 4 * sum(piece.length for piece in pieces)
        > 0
    )
    for piece in pieces:
        ids = sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        assert zlib.crc32(ids) == piece.ids_crc32

    corpus_pipeline.main([data_dir, output_dir])
    assert (
        f"{len(sequences)} sequences in {tables.path('sequences')}"
        in capsys.readouterr().out
    )
