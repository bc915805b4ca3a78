"""Queries that run each operator over a full table with its production settings. Each takes ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id,
embedding). Large outputs such as texts and token ids are returned as digests, which makes runs cheap to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    format_string,
    octet_length,
    sha2,
    size,
)

from cabstand.llm import bpe, corpus, toxicity
from cabstand.llm.documents import doc_id, text_or_empty
from cabstand.llm.exact_dedup import find_exact_duplicates
from cabstand.llm.licenses import scan_licenses
from cabstand.llm.nearest import quantize, top_k_by_inner_product
from cabstand.llm.packing import pack_documents
from cabstand.llm.quality import fit_quality
from cabstand.llm.simhash import find_near_duplicates
from cabstand.llm.substring_dedup import remove_repeated_passages
from cabstand.llm.token_counts import count_tokens

CONTEXT_LIMIT = 4096
QUERY_EVERY = 50


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages. Return each document's total and removed word counts and cleaned text digest."""
    cleaned = remove_repeated_passages(
        _load_documents(spark, data_dir), window=20, keep_layout=False
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        _load_documents(spark, data_dir), corpus.WORD_VOCABULARY
    ).select("doc_id", "round_trip.*")
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard license notices detected in each document, with the fraction of each notice matched."""
    return scan_licenses(_load_documents(spark, data_dir))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the 2048-token training sequences, with a checksum of its token ids."""
    chunks = pack_documents(
        _load_documents(spark, data_dir),
        corpus.TRAINING_VOCABULARY,
        corpus.END_OF_DOCUMENT,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without the labels of the held-out third."""
    documents = _load_documents(spark, data_dir)
    model = fit_quality(
        documents, corpus.load_training_labels(spark, data_dir, "quality")
    )
    return _to_predictions(model.score(documents), 0.5)


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top five others by inner product, after quantizing to steps of 1/256."""
    embeddings = corpus.table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k_by_inner_product(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity score, training without the labels of the held-out third."""
    documents = _load_documents(spark, data_dir)
    model = toxicity.fit_toxicity(
        documents, corpus.load_training_labels(spark, data_dir, "toxic")
    )
    return _to_predictions(model.score(documents), toxicity.THRESHOLD)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component of near duplicates."""
    components = find_near_duplicates(
        _load_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context limit."""
    return count_tokens(
        _load_documents(spark, data_dir), corpus.COUNTING_VOCABULARY
    ).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    return find_exact_duplicates(_load_documents(spark, data_dir))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.table(spark, data_dir, "documents").select(doc_id(), text_or_empty())


def _to_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", corpus.held_out(), "score", predicted)
