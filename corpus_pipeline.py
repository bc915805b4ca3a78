"""Five-stage pipeline of ``cabstand.llm`` operators that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All but the last preserve their input columns, regardless of column names or null
values. Every stage returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from cabstand.llm import corpus
from cabstand.llm.documents import wrap_in_struct
from cabstand.llm.exact_dedup import drop_exact_duplicates
from cabstand.llm.packing import pack_documents
from cabstand.llm.simhash import drop_near_duplicates
from cabstand.llm.substring_dedup import remove_repeated_passages
from cabstand.llm.toxicity import fit_toxicity
from cabstand.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as empty, and duplicates get the same prediction.

    The model is trained on the labelled documents in ``sf_dir``, so ``docs`` does not need labels.
    """
    training_df = corpus.table(spark, sf_dir, "documents")
    return fit_toxicity(
        training_df, corpus.load_training_labels(spark, sf_dir, "toxic")
    ).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text is treated as empty, and identical rows are kept once."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 20 or more words after their first occurrence, and update ``n_chars`` if present.

    Documents with all words removed are dropped. Documents with no words removed are unchanged, even if null or empty.
    """
    deduped_df = remove_repeated_passages(
        wrap_in_struct(docs, col("doc_id"), col("text")), window=20
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("n_removed") > 0, length).otherwise(col("row.n_chars"))
        )
    return (
        deduped_df.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per chunk with its token ids and their checksum.

    Null or empty text produces only the end-of-document token. Null ids are preserved.
    """
    chunks_df = pack_documents(docs, corpus.TRAINING_VOCABULARY, corpus.END_OF_DOCUMENT)
    return chunks_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = corpus.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
