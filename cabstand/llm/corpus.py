"""Readers and production settings for corpus tables, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

# Vocabulary files, relative to $TOKENIZER_DIR.
WORD_VOCABULARY = "word_bpe_49k.json"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the one-third holdout set for classifier evaluation. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``label_col`` from the labels table, excluding documents in the holdout set."""
    return (
        table(spark, data_dir, "labels")
        .filter(~held_out())
        .select("doc_id", col(label_col).alias("label"))
    )
