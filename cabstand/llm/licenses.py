"""License detection with MinHash LSH over sliding windows, using only built-in DataFrame functions.

A license notice is too small a part of a document to be detected from a whole-document signature, so each text is
split into short overlapping windows of word shingles. The bands of each window's MinHash signature are looked up in
a broadcast index of the templates, and each candidate template is verified by counting how many of its shingles
occur around the window. All of this runs in the scan stage; only verified matches are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, log, log1p
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    array_remove,
    broadcast,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    sequence,
    split,
    transform,
    when,
    xxhash64,
)

from cabstand.functions.columns import typed_literal
from cabstand.llm.documents import doc_id, text_or_empty
from cabstand.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate

# Caps the size of the broadcast templates. Allows a few thousand full licenses, or about 25 MB of hashes.
MAX_TEMPLATE_CHARACTERS = 2**24


@dataclass(frozen=True)
class ScanSettings:
    """Shingling, windowing and match thresholds for the license scan.

    ``containment`` is the minimum fraction of a template's shingles that a match must contain, and
    ``miss_probability`` is an upper bound on the false negative rate.

    Shingles default to three words, the length of the shortest notices. Each band is a single MinHash value: unrelated
    texts share almost no shingles, so longer bands would reduce recall without improving precision.
    """

    shingle_words: int = 3
    containment: float = 0.8
    window_shingles: int = 4
    window_step: int = 3
    miss_probability: float = 1e-4

    def __post_init__(self):
        if not (
            0 < self.containment <= 1
            and 0 < self.miss_probability < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "containment and miss_probability must be shares, and a shingle needs a word"
            )
        if not 1 <= self.window_step < self.window_shingles:
            raise ValueError("windows must advance, and overlap")

    @property
    def band_collision_probability(self) -> float:
        """Lower bound on the probability that a single band finds a true match, for any template length.

        A shared shingle causes a band collision if it has the minimum hash among the template's ``t`` shingles and its
        window's ``w`` shingles, which has probability at least ``1 / (t + w - 1)``. Only one shingle can be the
        template's minimum, so the probabilities for the ``ceil(containment * t)`` shared shingles can be summed.
        """
        sizes = range(1, ceil(self.window_shingles / self.containment) + 1)
        return min(
            ceil(self.containment * size - 1e-9) / (size + self.window_shingles - 1)
            for size in sizes
        )

    @property
    def bands(self) -> int:
        return ceil(
            log(self.miss_probability) / log1p(-self.band_collision_probability)
        )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return one row per document and matching template: ``doc_id``, ``license``, ``template``, ``containment``.

    Words are case-insensitive runs of letters and digits. ``containment`` is the highest fraction of the template's
    distinct shingles found within twice the template's length of any one candidate window. Documents without a match,
    including null and empty ones, produce no rows. Rows with the same id are aggregated together, as are rows with a
    null id. A template shorter than one shingle never matches.
    """
    index_df, templates_df = _build_template_tables(
        documents.sparkSession, templates, settings
    )
    shingled_df = _with_shingles(documents.select(doc_id(), text_or_empty()), settings)
    last_index = F.size("shingles") - 1
    starts = when(
        last_index >= 0, sequence(lit(0), last_index, lit(settings.window_step))
    )
    window = [
        get("shingles", least(col("start") + i, last_index))
        for i in range(settings.window_shingles)
    ]
    bands_df = shingled_df.withColumn("start", explode(starts)).withColumn(
        "seed", explode(_band_seeds(settings))
    )
    minhash_df = bands_df.withColumn(
        "minimum", least(*(_permutation_hash(shingle) for shingle in window))
    )
    candidates_df = minhash_df.join(broadcast(index_df), "minimum").join(
        broadcast(templates_df), "number"
    )

    begin = greatest(col("start") - col("reach"), lit(0))
    context = F.slice(
        "shingles",
        begin + 1,
        col("start") + settings.window_shingles + col("reach") - begin,
    )
    containment = F.size(array_intersect("wanted", context)) / F.size("wanted")
    scored_df = candidates_df.select(
        "doc_id", "license", "template", containment.alias("containment")
    )
    matches_df = scored_df.filter(col("containment") >= settings.containment)
    return matches_df.groupBy("doc_id", "license", "template").agg(
        F.max("containment").alias("containment")
    )


def _build_template_tables(
    spark: SparkSession, templates: Sequence[LicenseTemplate], settings: ScanSettings
) -> tuple[DataFrame, DataFrame]:
    """Build the per-band MinHash index and the template verification table, which share the join key ``number``."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time"
        )
    rows = [
        {"number": template_id, **template._asdict()}
        for template_id, template in enumerate(templates)
    ]
    rows_literal = typed_literal(
        rows, "array<struct<number: int, license: string, name: string, text: string>>"
    )
    raw_df = (
        spark.range(1, numPartitions=1)
        .select(inline(rows_literal))
        .withColumnRenamed("name", "template")
    )
    shingled_df = _with_shingles(raw_df, settings).filter("size(shingles) > 0")
    index_df = shingled_df.withColumn("seed", explode(_band_seeds(settings))).select(
        "number", array_min(transform("shingles", _permutation_hash)).alias("minimum")
    )
    templates_df = shingled_df.selectExpr(
        "number",
        "license",
        "template",
        "array_distinct(shingles) AS wanted",
        "2 * size(shingles) AS reach",
    )
    return index_df, templates_df


def _with_shingles(df: DataFrame, settings: ScanSettings) -> DataFrame:
    """Replace ``text`` with ``shingles``, an ordered array of the 64-bit hashes of its word shingles."""
    shingle_size = settings.shingle_words
    words = array_remove(split(lower("text"), r"[^\p{L}\p{N}]+"), "")
    num_shingles = greatest(F.size("words") - (shingle_size - 1), lit(0))
    shingles = transform(
        F.slice("words", 1, num_shingles),
        lambda word, i: xxhash64(
            word, *(get("words", i + offset) for offset in range(1, shingle_size))
        ),
    )
    return (
        df.withColumn("words", words)
        .withColumn("shingles", shingles)
        .drop("text", "words")
    )


def _band_seeds(settings: ScanSettings) -> Column:
    rng = Random(0)
    return array(
        *(lit(rng.getrandbits(63)).cast("long") for _ in range(settings.bands))
    )


def _permutation_hash(shingle: Column) -> Column:
    """Hash a shingle with the band's ``seed`` column to simulate a random permutation."""
    return xxhash64(shingle.bitwiseXOR(col("seed")))
