"""Test limits on how much data a Python worker holds in memory at once. The padded pages are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from productlake.functions.batched import apply_to_batches
from productlake.jobs import scrape
from productlake.operators import pages
from productlake.session import BATCH_BYTES_SETTING, small_batches
from productlake.sources.currencies import default_currency_symbols
from productlake.sources.store import Store
from productlake.sources.tables import QUARANTINED_PAGES
from tests.support.compare import assert_rows_equal, collect_rows, settings

MEGABYTE = 2**20


def test_scrape_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    @F.arrow_udf("string")
    def check_batch_size(html):
        if html.nbytes > 4 * MEGABYTE:
            raise MemoryError(f"a batch of {html.nbytes} bytes")
        return html

    original_extract = pages.extract
    url = "https://shop.example/pp_1.html"
    monkeypatch.setattr(
        pages,
        "extract",
        lambda html, field: original_extract(check_batch_size(html), field),
    )
    retried_fetches = spark.range(200, numPartitions=1).selectExpr(
        "id AS fetch_id",
        f"'{url}' AS url",
        "'item' AS page_kind",
        "int(NULL) AS page_no",
        "TIMESTAMP_NTZ '2024-07-01' AS fetched_at",
        "concat('<script>', id, repeat(' ', 100000), '</script>') AS html",
    )
    store = Store(spark, tmp_path)
    scrape.scrape_item(
        store, retried_fetches, default_currency_symbols(spark), "item", url
    )
    assert_rows_equal(
        store.read(QUARANTINED_PAGES).select("fetch_id", "reason"), [(199, "no_root")]
    )
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_batch_size_limit_persists_until_last_context_exits(spark):
    first_context = small_batches(spark)
    first_context.__enter__()
    with pytest.raises(OSError), small_batches(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(BATCH_BYTES_SETTING, None) is not None
        raise OSError
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_configured_batch_size_is_not_overridden(spark):
    with settings(spark, {BATCH_BYTES_SETTING: "16m"}):
        with small_batches(spark):
            assert spark.conf.get(BATCH_BYTES_SETTING) == "16m"
        assert spark.conf.get(BATCH_BYTES_SETTING) == "16m"


def test_large_batch_is_converted_to_python_objects_in_chunks(spark):
    def measure_text_and_chunk_lengths(texts):
        lengths = [len(text or "") for text in texts]
        return ([length, sum(lengths)] for length in lengths)

    length_sql = (
        "CASE id WHEN 7 THEN 3000000 WHEN 8 THEN 0 ELSE 100000 + int(id) END AS length"
    )
    texts = spark.range(100, numPartitions=1).selectExpr(
        length_sql, "nullif(repeat('x', length), '') AS text"
    )
    rows = collect_rows(
        texts.select(
            "length",
            apply_to_batches(
                measure_text_and_chunk_lengths, "text", ArrayType(LongType())
            ),
        )
    )
    assert len(rows) == 100
    assert all(
        text_length == length and chunk_length <= max(MEGABYTE, text_length)
        for length, (text_length, chunk_length) in rows
    )
