"""Read pages saved as plain HTML files, which carry no fetch metadata."""

from pyspark.sql import DataFrame, SparkSession

from productlake.operators.pages import with_detected_kinds

HTML_FILE_GLOB = "*.[hH][tT][mM]{,l,L}"


def read_saved_pages(spark: SparkSession, input_dir: str, run_id: int = 0) -> DataFrame:
    """Read ``.html`` and ``.htm`` files under ``input_dir`` as fetches, one row per file and detected page kind.

    Kinds are detected by their root elements, so a product page with reviews yields both an item and a review fetch.
    A file with no known root element defaults to an item fetch so that the load quarantines it. The file path is used
    as the URL and its UTC modification time as the fetch time. Invalid UTF-8 bytes become replacement characters.
    """
    html_files = spark.read.format("binaryFile").load(
        input_dir, recursiveFileLookup=True, pathGlobFilter=HTML_FILE_GLOB
    )
    pages = html_files.selectExpr(
        "path AS url",
        "modificationTime AS saved_at",
        "make_valid_utf8(string(content)) AS html",
    )
    return (
        with_detected_kinds(pages)
        .selectExpr("*", "explode_outer(kinds_shown) AS kind")
        .selectExpr(
            "xxhash64(url, saved_at, kind) AS fetch_id",
            f"{run_id}L AS run_id",
            "url",
            "coalesce(kind, 'item') AS page_kind",
            "IF(kind = 'review', 0, NULL) AS page_no",
            "TIMESTAMP_NTZ '1970-01-01' + unix_micros(saved_at) * INTERVAL 1 MICROSECOND AS fetched_at",
            "html",
        )
    )
