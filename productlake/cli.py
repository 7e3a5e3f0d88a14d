"""Command-line interface for ``python -m productlake`` and ``spark-submit``, with one subcommand per job."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from productlake.jobs import (
    corrections,
    deliveries,
    discovery,
    enrich,
    pages,
    reports,
    scrape,
    service,
    upkeep,
)
from productlake.jobs.counts import counted, load_counts
from productlake.jobs.load import Load
from productlake.jobs.merge import StoreMerge
from productlake.operators.calibration import DEFAULT_ABSTENTION_RATE
from productlake.operators.crawl import DEFAULT_MAX_PRODUCTS
from productlake.operators.increments import DEFAULT_REVIEW_LIMIT
from productlake.operators.languages import (
    DEFAULT_BUDGET,
    TEXT_PREFIX,
    FULL_TEXT,
    LanguageDetector,
    Reading,
)
from productlake.operators.questions import DEFAULT_QUOTA
from productlake.plans import all_queries
from productlake.session import build_session
from productlake.sources import feeds
from productlake.sources.currencies import default_currency_symbols
from productlake.sources.saved_pages import read_saved_pages
from productlake.sources.store import Store
from productlake.sources.tables import REVIEW_LANGUAGES, STORE_TABLES
from productlake.streaming.pages import start_page_load
from productlake.streaming.reviews import start_review_edits

CliArgs = argparse.Namespace


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry of the form ``name=value``."""
    name, value = text.split("=", 1)
    return name, value


def limit(text: str) -> int | None:
    """Parse an integer limit; ``all`` means no limit."""
    return None if text == "all" else int(text)


ARGUMENTS = {
    "url": dict(help="the page at which the run starts"),
    "name": dict(
        choices=all_queries(),
        metavar="name",
        help="the query's name; see the list command",
    ),
    "--store": dict(required=True, help="the store's folder"),
    "--namespace": dict(
        help="also register the store's tables in the Spark catalog under this name"
    ),
    "--load-id": dict(
        required=True,
        help="a name for this load; give the same one again to finish a load that failed",
    ),
    "--pages": dict(required=True, help="Parquet files of fetched pages"),
    "--html": dict(required=True, help="a folder of saved pages, one .html file each"),
    "--products": dict(required=True, help="Parquet files of scraped product records"),
    "--reviews": dict(help="Parquet files of scraped review records"),
    "--replies": dict(
        required=True, help="Parquet files of recorded replies of a language service"
    ),
    "--symbols": dict(
        help="Parquet files of (symbol, currency_type), in place of the shop's own currencies"
    ),
    "--data": dict(
        required=True,
        help="a folder of feeds and an exported store, each as <name>.parquet",
    ),
    "--corpus": dict(required=True, help="Parquet files of (text, lang)"),
    "--edits": dict(required=True, help="Parquet files of scraped review records"),
    "--target": dict(
        help="copy the store to this new folder instead, with one row per site review"
    ),
    "--output": dict(
        help="write the result to this new folder instead of showing its first rows"
    ),
    "--max-products": dict(
        type=limit,
        default=DEFAULT_MAX_PRODUCTS,
        help="per catalog, or all (%(default)s)",
    ),
    "--review-limit": dict(
        type=limit,
        default=DEFAULT_REVIEW_LIMIT,
        help="pages per product, or all (%(default)s)",
    ),
    "--sort": dict(
        choices=["newest", "relevant"],
        default="newest",
        help="the catalog's order (%(default)s)",
    ),
    "--no-reviews": dict(
        action="store_true", help="load the product without its reviews"
    ),
    "--max-reviews": dict(
        type=limit,
        default=DEFAULT_BUDGET,
        help="to tag in this run, or all (%(default)s)",
    ),
    "--detector": dict(
        default="default",
        help="the saved detector to use; an unknown name trains a new one",
    ),
    "--detector-store": dict(
        help="take the saved detector from the store in this folder"
    ),
    "--item-reviews": dict(
        action="store_true",
        help="read the reviews on product pages too, and report per page",
    ),
    "--whole-texts": dict(
        action="store_true",
        help=f"let a new detector read all text, not {TEXT_PREFIX.max_chars} characters",
    ),
    "--every": dict(
        help="keep running and look for new files this often, such as '1 minute'"
    ),
    "--files-per-batch": dict(type=int, help="the most files to take in one batch"),
    "--bytes-per-batch": dict(
        type=int, help="the most bytes to take in one batch, unless one file is larger"
    ),
    "--archive": dict(
        help="have Spark move the files that it has loaded to this folder"
    ),
    "--source": dict(
        required=True, help="the folder of the store to merge in, which is only read"
    ),
    "--refusal-rate": dict(
        type=float,
        default=DEFAULT_ABSTENTION_RATE,
        help="the share of texts in learned languages to risk (%(default)s)",
    ),
    "--hold-back": dict(
        action="store_true",
        help="keep reviews in unlearned languages pending, without an empty tag",
    ),
    "--retry-held-back": dict(
        action="store_true", help="also judge the reviews that earlier runs held back"
    ),
    "--names-from": dict(
        help="Parquet files of (text, lang) that name the languages which the store's tags do not"
    ),
    "--groups-from": dict(
        help="keep the groups of this saved detector, and only name more of them"
    ),
    "--samples": dict(
        type=int,
        default=discovery.DEFAULT_SAMPLES,
        help="to list per unnamed language (%(default)s)",
    ),
    "--quota": dict(
        type=int,
        default=DEFAULT_QUOTA,
        help="the requests that one session may send (%(default)s)",
    ),
    "--held-back-only": dict(
        action="store_true",
        help="ask only about the reviews that a detector has held back",
    ),
    "--conf": dict(
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    ),
}


def _store(spark: SparkSession, options: CliArgs) -> Store:
    return Store(spark, options.store, namespace=options.namespace)


def _get_default_symbols(spark: SparkSession, options: CliArgs) -> DataFrame:
    if options.symbols:
        return feeds.read_checked(spark, options.symbols, feeds.CURRENCY_SYMBOL_COLUMNS)
    return default_currency_symbols(spark)


def _get_page_inputs(
    spark: SparkSession, options: CliArgs
) -> tuple[Store, DataFrame, DataFrame, str]:
    return (
        _store(spark, options),
        feeds.read_pages(spark, options.pages),
        _get_default_symbols(spark, options),
        options.load_id,
    )


def _resolve_detector(
    store: Store, options: CliArgs, text_options: Reading
) -> LanguageDetector:
    if options.detector_store:
        detector = enrich.load_detector(
            Store(store.spark, options.detector_store), options.detector
        )
    else:
        detector = enrich.saved_detector(store, options.detector, text_options)
    if not (detector and detector.model.labels):
        raise SystemExit(
            "There is no such detector and no tagged reviews to learn from. Run train-detector first."
        )
    return detector


def create_store(spark: SparkSession, options: CliArgs) -> None:
    """Create the store's eight tables if they do not exist."""
    _store(spark, options).create(*STORE_TABLES)


def import_store(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Import an exported store, rejecting orphan rows."""
    store = _store(spark, options)
    upkeep.import_exported_tables(store, feeds.Dataset(spark, options.data))
    return upkeep.build_import_report(store)


def scrape_site(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Load the products and reviews of every department on the home page."""
    limits = options.max_products, options.review_limit
    return scrape.scrape_site(
        *_get_page_inputs(spark, options),
        options.url,
        *limits,
        sort_newest=options.sort == "newest",
    )


def scrape_catalog(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Load the products and reviews of one catalog."""
    limits = options.max_products, options.review_limit
    return scrape.scrape_catalog(
        *_get_page_inputs(spark, options),
        options.url,
        *limits,
        sort_newest=options.sort == "newest",
    )


def scrape_item(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Load one product and its new reviews."""
    return scrape.scrape_item(
        *_get_page_inputs(spark, options),
        options.url,
        not options.no_reviews,
        options.review_limit,
    )


def load_pages(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Load all fetched product and review pages, without any limit."""
    store, *inputs = _get_page_inputs(spark, options)
    if options.item_reviews:
        return pages.load_pages_with_reviews(store, *inputs)
    with counted(store, options.load_id):
        pages.load_pages(store, *inputs)
    return load_counts(store, options.load_id)


def run_delivery(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Load a delivery of fetched pages, then tag all untagged reviews using their full text."""
    store, *inputs = _get_page_inputs(spark, options)
    deliveries.run_delivery(
        store, *inputs, _resolve_detector(store, options, FULL_TEXT)
    )
    return load_counts(store, options.load_id)


def load_html(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Load products and reviews from saved HTML files."""
    store = _store(spark, options)
    with counted(store, options.load_id):
        pages.load_pages(
            store,
            read_saved_pages(spark, options.html),
            _get_default_symbols(spark, options),
            options.load_id,
        )
    return load_counts(store, options.load_id)


def load_records(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Load a batch of already parsed product and review records."""
    load = Load(_store(spark, options), options.load_id)
    reviews_df = (
        feeds.read_checked(spark, options.reviews, feeds.SCRAPED_REVIEW_COLUMNS)
        if options.reviews
        else None
    )
    with counted(load.store, load.load_id):
        load.run(
            feeds.read_checked(spark, options.products, feeds.SCRAPED_PRODUCT_COLUMNS),
            reviews_df,
            _get_default_symbols(spark, options),
        )
    return load_counts(load.store, load.load_id)


def stream_pages(spark: SparkSession, options: CliArgs) -> None:
    """Incrementally load new page files, either once or continuously."""
    batch_limits = options.files_per_batch, options.bytes_per_batch
    page_stream = feeds.read_stream(
        spark,
        options.pages,
        feeds.SHOP_PAGE_COLUMNS,
        *batch_limits,
        archive=options.archive,
    )
    start_page_load(
        page_stream,
        _store(spark, options),
        _get_default_symbols(spark, options),
        options.every,
    ).awaitTermination()


def train_detector(spark: SparkSession, options: CliArgs) -> None:
    """Train a language detector on a labeled corpus and save it in the store."""
    corpus_df = feeds.read_checked(spark, options.corpus, feeds.LABELLED_TEXT_COLUMNS)
    detector = enrich.train_from_corpus(
        _store(spark, options),
        corpus_df,
        options.detector,
        holds_back=options.hold_back,
    )
    if not detector.model.labels:
        raise SystemExit("The corpus has no text with a language.")


def tag_languages(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Tag untagged reviews with their language, using a saved detector or one trained on the tagged reviews."""
    store = _store(spark, options)
    detector = _resolve_detector(
        store, options, FULL_TEXT if options.whole_texts else TEXT_PREFIX
    )
    enrich.enrich(store, options.load_id, options.max_reviews, detector)
    return (
        store.added_by(REVIEW_LANGUAGES, options.load_id)
        .groupBy("detected_language")
        .count()
    )


def tag_known_languages(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Tag reviews in languages learned from existing tags, and list the deferred reviews for a language service."""
    store = _store(spark, options)
    enrich.tag_known_languages(
        store,
        options.load_id,
        options.max_reviews,
        options.detector,
        options.refusal_rate,
        options.retry_held_back,
    )
    return enrich.get_deferred_reviews(store)


def discover_languages(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Cluster reviews by language, tag the identifiable clusters, and sample the rest for a service to label."""
    store = _store(spark, options)
    corpus_df = (
        feeds.read_checked(spark, options.names_from, feeds.LABELLED_TEXT_COLUMNS)
        if options.names_from
        else None
    )
    detector = discovery.get_or_create_group_detector(
        store, options.detector, corpus_df, options.groups_from
    )
    enrich.enrich(
        store,
        options.load_id,
        None,
        detector,
        allow_untrained=True,
        retry_held_back=True,
    )
    return discovery.sample_reviews_for_labeling(store, detector, options.samples)


def calibrate_detector(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Save a detector whose confidence is calibrated to its accuracy, and report accuracy per confidence band."""
    store = _store(spark, options)
    enrich.calibrate(store, options.detector)
    return (
        store.added_by(enrich.CERTAINTY_BANDS, options.detector)
        .drop("load_id")
        .orderBy("band_from")
    )


def audit_detector(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Evaluate a saved detector's confidence scores against language service replies that are not yet loaded."""
    store = _store(spark, options)
    replies_df = feeds.read_checked(
        spark, options.replies, feeds.LANGUAGE_REPLY_COLUMNS
    )
    bands_df = service.audit_detector(
        store,
        _resolve_detector(store, options, TEXT_PREFIX),
        replies_df,
        options.load_id,
    )
    return bands_df.orderBy("band_from")


def plan_requests(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Write language service requests, one per distinct text prefix, batched into quota-sized sessions."""
    return service.plan_requests(
        _store(spark, options), options.load_id, options.quota, options.held_back_only
    )


def share_tags(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Propagate existing tags to reviews with the same text prefix, without calling a service or detector."""
    return (
        service.share_tags(_store(spark, options), options.load_id)
        .groupBy("detected_language")
        .count()
    )


def load_replies(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Tag reviews from recorded language service replies."""
    store = _store(spark, options)
    enrich.store_replies(
        store,
        feeds.read_checked(spark, options.replies, feeds.LANGUAGE_REPLY_COLUMNS),
        options.load_id,
    )
    return (
        store.added_by(REVIEW_LANGUAGES, options.load_id)
        .groupBy("detected_language")
        .count()
    )


def readmit_reviews(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Reprocess quarantined reviews whose product has since been loaded."""
    return upkeep.reprocess_quarantined_reviews(_store(spark, options), options.load_id)


def apply_edits(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Update stored reviews with changes found in later scrapes."""
    store = _store(spark, options)
    corrections.apply_edits(
        store,
        feeds.read_checked(spark, options.edits, feeds.SCRAPED_REVIEW_COLUMNS),
        options.load_id,
    )
    return corrections.build_edit_report(store, options.load_id)


def stream_edits(spark: SparkSession, options: CliArgs) -> None:
    """Incrementally update stored reviews from new record files, either once or continuously."""
    batch_limits = options.files_per_batch, options.bytes_per_batch
    edit_stream = feeds.read_stream(
        spark,
        options.edits,
        feeds.SCRAPED_REVIEW_COLUMNS,
        *batch_limits,
        archive=options.archive,
    )
    start_review_edits(
        edit_stream, _store(spark, options), options.every
    ).awaitTermination()


def redetect_tags(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Rerun language detection and replace tags that clearly conflict with the review text."""
    store = _store(spark, options)
    corrections.redetect_languages(store, options.load_id)
    return store.added_by(corrections.TAG_REPLACEMENTS, options.load_id)


def merge_store(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Merge missing rows from another crawler's store into this one, and report the id mapping."""
    merge = StoreMerge(
        Store(spark, options.source), _store(spark, options), options.load_id
    )
    merge.run()
    return merge.report()


def convert_prices(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Write the shop's monthly exchange rates and the price history in USD."""
    return reports.convert_prices_to_usd(_store(spark, options), options.load_id)


def plan_revisits(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Write a list of all products, ordered by priority for the next crawl."""
    return reports.publish_revisit_list(_store(spark, options), options.load_id)


def compact_store(spark: SparkSession, options: CliArgs) -> None:
    """Compact the store's tables into fewer files, and print the directories that are no longer in use."""
    store = _store(spark, options)
    if options.target:
        upkeep.copy_deduplicated(store, Store(spark, options.target))
    else:
        print(*upkeep.compact_tables(store), sep="\n")


def query(spark: SparkSession, options: CliArgs) -> DataFrame:
    """Run a predefined query on a data directory or a store."""
    return all_queries()[options.name](spark, options.data)


_STORE_ARGS = "--store --namespace"
_PAGE_ARGS = f"{_STORE_ARGS} --load-id --pages --symbols --output"
COMMANDS: dict[Callable[[SparkSession, CliArgs], DataFrame | None], str] = {
    create_store: _STORE_ARGS,
    import_store: f"{_STORE_ARGS} --data --output",
    scrape_site: f"url {_PAGE_ARGS} --max-products --review-limit --sort",
    scrape_catalog: f"url {_PAGE_ARGS} --max-products --review-limit --sort",
    scrape_item: f"url {_PAGE_ARGS} --no-reviews --review-limit",
    load_pages: f"{_PAGE_ARGS} --item-reviews",
    run_delivery: f"{_PAGE_ARGS} --detector --detector-store",
    load_html: f"{_STORE_ARGS} --load-id --html --symbols --output",
    load_records: f"{_STORE_ARGS} --load-id --products --reviews --symbols --output",
    stream_pages: f"{_STORE_ARGS} --pages --symbols --every --files-per-batch --bytes-per-batch --archive",
    train_detector: f"{_STORE_ARGS} --corpus --detector --hold-back",
    tag_languages: f"{_STORE_ARGS} --load-id --max-reviews --detector --detector-store --whole-texts --output",
    tag_known_languages: f"{_STORE_ARGS} --load-id --max-reviews --detector --refusal-rate --retry-held-back --output",
    discover_languages: f"{_STORE_ARGS} --load-id --detector --names-from --groups-from --samples --output",
    calibrate_detector: f"{_STORE_ARGS} --detector --output",
    audit_detector: f"{_STORE_ARGS} --load-id --replies --detector --detector-store --output",
    plan_requests: f"{_STORE_ARGS} --load-id --quota --held-back-only --output",
    share_tags: f"{_STORE_ARGS} --load-id --output",
    load_replies: f"{_STORE_ARGS} --load-id --replies --output",
    readmit_reviews: f"{_STORE_ARGS} --load-id --output",
    apply_edits: f"{_STORE_ARGS} --load-id --edits --output",
    stream_edits: f"{_STORE_ARGS} --edits --every --files-per-batch --bytes-per-batch --archive",
    redetect_tags: f"{_STORE_ARGS} --load-id --output",
    merge_store: f"{_STORE_ARGS} --load-id --source --output",
    convert_prices: f"{_STORE_ARGS} --load-id --output",
    plan_revisits: f"{_STORE_ARGS} --load-id --output",
    compact_store: f"{_STORE_ARGS} --target",
    query: "name --data --output",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="productlake", description="Turn a shop's fetched pages into tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="Show the ready-made queries.").set_defaults(
        run=None
    )
    for handler, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in [*arg_names.split(), "--conf"]:
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show or write its result."""
    options = build_parser().parse_args(argv)
    if options.run is None:
        for name, query_func in sorted(all_queries().items()):
            print(f"{name}: {query_func.__doc__.splitlines()[0]}")
        return
    result_df = options.run(build_session(settings=dict(options.conf)), options)
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(truncate=60)
