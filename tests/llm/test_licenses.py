import re
from math import ceil

import pytest

from cabstand.llm import queries
from cabstand.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from cabstand.llm.licenses import ScanSettings, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_row_multiset,
    get_final_plan,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str | None, length: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    }


def brute_force_license_matches(texts, templates, settings: ScanSettings):
    for doc_id, text in enumerate(texts):
        doc_shingles = shingles(text, settings.shingle_words)
        for template in templates:
            template_shingles = shingles(template.text, settings.shingle_words)
            if (
                template_shingles
                and (
                    containment := len(template_shingles & doc_shingles)
                    / len(template_shingles)
                )
                >= settings.containment
            ):
                yield doc_id, template.license, template.name, containment


def replace_every_nth_word(text: str, n: int) -> str:
    return " ".join(
        "altered" if i % n == n - 1 else word for i, word in enumerate(text.split())
    )


@pytest.mark.parametrize(
    "settings", [ScanSettings(), ScanSettings(5, 0.5, window_shingles=8, window_step=4)]
)
def test_matches_brute_force_on_verbatim_edited_and_reformatted_notices(
    spark, settings
):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(100_000, 0)} All rights reserved.",
        "all rights reserved " * 5000,
        "all rights",
    ]
    for i, template in enumerate(STANDARD_TEMPLATES):
        variants = (
            template.text,
            template.text.upper().replace(" ", "\n * "),
            *(replace_every_nth_word(template.text, n) for n in (6, 25)),
        )
        texts += [
            f"{generate_text(i + j, j)} {variant} {generate_text(j, i)}"
            for j, variant in enumerate(variants)
        ]
    matches_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, enumerate(texts))),
        settings=settings,
    )
    expected = list(brute_force_license_matches(texts, STANDARD_TEMPLATES, settings))
    assert to_row_multiset(matches_df) == to_row_multiset(expected)
    assert any(containment < 1 for *_, containment in expected)


def test_lsh_bands_retrieve_lowest_similarity_matches(spark):
    templates = [
        LicenseTemplate("made-up", str(seed), generate_text(3, seed, vocabulary=10**9))
        for seed in range(300)
    ]
    texts = [
        f"{generate_text(20 + n % 7, n)} {template.text} {generate_text(20, -n)}"
        for n, template in enumerate(templates)
    ]
    assert to_row_multiset(
        scan_licenses(make_documents_df(spark, enumerate(texts)), templates)
    ) == to_row_multiset(brute_force_license_matches(texts, templates, ScanSettings()))


@pytest.mark.parametrize(
    "settings", [ScanSettings(), ScanSettings(containment=0.3, miss_probability=1e-6)]
)
def test_band_count_bounds_miss_probability_for_every_template_length(settings):
    for shingle_count in range(1, 3000):
        collision_probability = ceil(settings.containment * shingle_count - 1e-9) / (
            shingle_count + settings.window_shingles - 1
        )
        assert (
            1 - collision_probability
        ) ** settings.bands <= settings.miss_probability


def test_duplicate_and_null_ids_are_reported_once(spark):
    rows = [(doc_id, "All rights reserved.") for doc_id in (None, None, 1, 1)]
    assert to_row_multiset(
        scan_licenses(make_documents_df(spark, rows)).select("doc_id")
    ) == to_row_multiset([(None,), (1,)])


def test_plan_has_one_shuffle_and_no_python_operators_or_cross_joins(spark, medium_dir):
    plan = get_final_plan(queries.license_scan(spark, medium_dir))
    assert not re.search("Python|Pandas|Arrow|RDD|NestedLoop|Cartesian", plan)
    assert plan.count("Exchange hashpartitioning") == 1


def test_returns_no_matches_without_documents_or_usable_templates(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
    for templates in ([], [LicenseTemplate("made-up", "short", "two words")]):
        assert (
            scan_licenses(
                make_documents_df(spark, [(1, "two words and more")]), templates
            ).collect()
            == []
        )
