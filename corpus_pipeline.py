"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the directory of the corpus
tables. All but the last preserve their input columns. See each stage's operator for how it handles
null ids and texts, duplicate rows and empty tables.

``python corpus_pipeline.py FOLDER TARGET`` writes each stage's table and the token sequences to
``TARGET``, then prints a summary of each stage. An interrupted run resumes where it stopped.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.decontamination import drop_contaminated
from chartlake.llm.line_dedup import drop_repeated_lines
from chartlake.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from chartlake.llm.quality import drop_low_quality, train_quality_model
from chartlake.llm.queries import PACKING_TOKENIZER
from chartlake.llm.simhash import drop_near_duplicates
from chartlake.llm.stages import StageTables, summarize_stages
from chartlake.llm.tables import QUALITY, read_table
from chartlake.llm.tokens import tokenizer_path
from chartlake.session import get_session
from chartlake.sources.scratch import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty texts and those rejected by a compression classifier trained on corpus labels."""
    training_docs = read_table(spark, sf_dir, "documents")
    labels = QUALITY.training_labels(spark, sf_dir)
    return drop_low_quality(
        docs, train_quality_model(training_docs, labels), QUALITY.threshold
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in an earlier document, keeping every row and updating ``n_chars``."""
    deduped_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ``ids``, checksum and position in a sequence of up to 2,048 tokens."""
    pieces = tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Only the final result outlives the call: the packed pieces with their token ids, ready for
    ``assemble_sequences``. To persist the cleaned texts too, use ``build_corpus``.
    """
    *filter_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def build_corpus(spark: SparkSession, sf_dir: str, target: str) -> StageTables:
    """Write each filtering stage's output to ``target`` and pack the remaining documents.

    The ``sequences`` table holds the token ids in the layout that ``run`` returns. Stages completed
    by an earlier call are not recomputed.
    """
    inputs = [
        read_table(spark, sf_dir, name) for name in ("documents", "labels", "benchmark")
    ]
    tables = StageTables(spark, target, inputs)
    docs = inputs[0]
    for name, stage in STAGES[:-1]:
        docs = tables.table(name, partial(stage, spark, docs, sf_dir))
    pieces = tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER))
    tables.table("sequences", lambda: assemble_sequences(pack_pieces(pieces)))
    return tables


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "folder", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("target", help="a new folder, or that of a stopped run")
    args = parser.parse_args(argv)
    spark = get_session()
    tables = build_corpus(spark, args.folder, args.target)
    stage_outputs = [(name, tables.read(name)) for name, _ in STAGES[:-1]]
    summarize_stages(
        [("input", read_table(spark, args.folder, "documents")), *stage_outputs]
    ).show(truncate=False)
    print(f"{tables.read('sequences').count()} sequences in {tables.path('sequences')}")


if __name__ == "__main__":
    main()
