"""Test language service request planning, tag sharing and audits. All reviews and replies are synthetic."""

import json
from datetime import datetime

import numpy as np
import pytest

from productlake.cli import main
from productlake.jobs import enrich, service
from productlake.operators.calibration import AUDIT_Z_SCORE, audit_certainty_bands
from productlake.operators.languages import untagged
from productlake.plans.languages import audit_language_certainty
from productlake.sources.feeds import LANGUAGE_REPLY_COLUMNS, Dataset
from productlake.sources.store import Store
from productlake.sources.tables import REVIEW_LANGUAGES, REVIEWS, to_ddl
from tests.support.compare import assert_rows_equal, collect_rows

LONG_TEXT = "ótimo " * 20
TEXTS = {
    1: "bueno",
    2: "bueno",
    3: "bueno",
    4: None,
    5: "",
    6: f"{LONG_TEXT}a",
    7: f"{LONG_TEXT}b",
    8: "dobry",
    9: "dobry",
}
TEXTS |= {10: "dobry", 11: "bene", **dict.fromkeys(range(100, 140), "good")}


def make_reply(review_id, language=None, error=None):
    results = [dict(language_name=language, percentage=90)]
    body = (
        dict(success=False, error=dict(code=error))
        if error
        else dict(success=True, results=results)
    )
    return review_id, review_id, review_id, datetime(2024, 7, 1), json.dumps(body)


@pytest.fixture
def store(spark, build_shop, tmp_path):
    """Return a store where "bueno" has two conflicting tags and the null text is tagged with no language."""
    reviews = [
        dict(review_id=n, item_id="pp_1", user_id=n, review_text=text)
        for n, text in TEXTS.items()
    ]
    tags = [(1, 1, "Spanish", 80), (2, 2, "Italian", 60), (3, 4, None, None)]
    return Store.working_copy(
        Dataset(spark, build_shop(reviews=reviews, review_languages=tags)), tmp_path
    )


def test_deduplicated_requests_tag_all_reviews_despite_crashes(spark, store, crash):
    def store_replies(load_id, *rows):
        enrich.store_replies(
            store,
            spark.createDataFrame(list(rows), to_ddl(LANGUAGE_REPLY_COLUMNS)).coalesce(
                1
            ),
            load_id,
        )

    store_replies("failed", make_reply(9, error=500), make_reply(100, error=104))
    with crash(service.LANGUAGE_REQUESTS):
        service.plan_requests(store, "plan", quota=2)
    expected_plan = [
        (0, 0, 100, "good", 40, 0),
        (1, 0, 6, LONG_TEXT[:100], 2, 0),
        (2, 1, 3, "bueno", 1, 0),
        (3, 1, 11, "bene", 1, 0),
        (4, 2, 8, "dobry", 3, 1),
    ]
    assert_rows_equal(service.plan_requests(store, "plan", quota=2), expected_plan)
    languages_by_id = {
        100: "English",
        6: "Portuguese",
        3: "Spanish",
        11: "Italian",
        8: "Polish",
    }
    store_replies("answers", *(make_reply(*entry) for entry in languages_by_id.items()))
    with crash(REVIEW_LANGUAGES):
        service.share_tags(store, "shared")
    shared_tags = [
        (5, None, None),
        (7, "Portuguese", 90),
        (9, "Polish", 90),
        (10, "Polish", 90),
    ]
    assert_rows_equal(
        service.share_tags(store, "shared"),
        shared_tags + [(n, "English", 90) for n in range(101, 140)],
    )
    assert untagged(store.read(REVIEWS), store.read(REVIEW_LANGUAGES)).isEmpty()
    assert_rows_equal(service.plan_requests(store, "plan", quota=2), expected_plan)


def test_plans_requests_for_deferred_reviews_only(store):
    for load_id in ("first", "second"):
        store.append(
            enrich.DEFERRED_REVIEWS,
            store.read(REVIEWS).filter("review_id IN (1, 5, 9, 10)"),
            load_id,
        )
    assert_rows_equal(
        service.plan_requests(store, "plan", held_back_only=True),
        [(0, 0, 9, "dobry", 2, 0)],
    )


def test_cli_commands_write_expected_output(spark, store, build_shop, tmp_path):
    replies_path = (
        build_shop(language_replies=[make_reply(1, "Spanish"), make_reply(8, "Polish")])
        + "/language_replies.parquet"
    )
    for table in (REVIEWS, REVIEW_LANGUAGES):
        Store(spark, tmp_path / "own").append(table, store.read(table), "import")
    for command in (
        f"audit-detector --replies {replies_path}",
        "share-tags",
        "plan-requests --quota 4",
    ):
        name, *options = command.split()
        main(
            [
                name,
                *options,
                "--store",
                str(tmp_path / "own"),
                "--load-id",
                name,
                "--output",
                str(tmp_path / name),
            ]
        )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "audit-detector")).select(
            "reviews", "percentage_right"
        ),
        [(1, 0.0)],
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "share-tags")), [(None, 1)])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "plan-requests"))
        .groupBy("session_no")
        .count(),
        [(0, 4), (1, 1)],
    )


def test_certainty_band_audit_uses_wilson_score_interval(spark):
    cases = [
        (99, 1_000, 900, "too_high"),
        (85, 5, 3, "plausible"),
        (55, 400, 400, "too_low"),
        (0, 7, 0, "plausible"),
    ]
    values_sql = ", ".join(str(case[:3]) for case in cases)
    detections = spark.sql(
        f"""SELECT certainty_percentage, 'a' AS detected_language, IF(n <= hits, 'a', 'b') AS stored_language
        FROM VALUES {values_sql} AS bands(certainty_percentage, size, hits)
        LATERAL VIEW explode(sequence(1, size)) t AS n"""
    )
    actual = sorted(
        collect_rows(
            audit_certainty_bands(detections).select(
                "band_from", "at_least", "at_most", "finding"
            )
        )
    )
    for (_, size, hits, expected), (_, *bounds, finding) in zip(
        sorted(cases), actual, strict=True
    ):
        accuracy = hits / size
        z_squared_over_n = AUDIT_Z_SCORE**2 / size
        roots = np.sort(
            np.roots(
                [1 + z_squared_over_n, -2 * accuracy - z_squared_over_n, accuracy**2]
            )
        )
        assert bounds == pytest.approx(100 * roots, abs=1e-5) and finding == expected


def test_audit_on_new_replies_accepts_calibrated_detector_and_flags_uncalibrated(
    spark, sample_shop, tmp_path
):
    calibrated_band = (
        audit_language_certainty(spark, sample_shop, str(tmp_path))
        .filter("band_from = 90")
        .first()
    )
    data = Dataset(spark, sample_shop)
    store = Store.working_copy(data, tmp_path)
    uncalibrated_audit = service.audit_detector(
        store, enrich.saved_detector(store), data.language_replies, "plain"
    )
    assert calibrated_band.reviews > 100 and calibrated_band.finding == "plausible"
    assert uncalibrated_audit.filter("band_from = 90").first().finding == "too_high"
    assert store.written(REVIEW_LANGUAGES).isEmpty()
