"""Read corpus tables and split their labels into training and held-out sets."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.training import in_fold


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class LabelledTask:
    """A classification task: its column in ``labels``, held-out fold and decision threshold."""

    column: str
    fold: int
    folds: int
    threshold: float

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read_table(spark, data_dir, "labels").filter(
            ~in_fold(self.fold, self.folds)
        )
        return labels.select("doc_id", F.col(self.column).alias("label"))

    def report(self, scored: DataFrame) -> DataFrame:
        held_out = in_fold(self.fold, self.folds).alias("held_out")
        predicted = (F.col("score") >= self.threshold).cast("int").alias("predicted")
        return scored.select("doc_id", held_out, "score", predicted)


QUALITY = LabelledTask("quality", fold=2, folds=4, threshold=0.7)
TOXICITY = LabelledTask("toxic", fold=0, folds=5, threshold=0.5)
