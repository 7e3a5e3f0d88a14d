"""Detect licence texts and notices by the Dice coefficient over word bigrams, using only native DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productlake.llm.expressions import let, shingle_hashes, text_or_empty
from productlake.llm.license_templates import LicenseTemplate, get_builtin_templates

# Remove differences that do not affect the licence: copyright holders, URLs and spelling variants.
NORMALISATION_RULES = (
    (
        r"(?:copyright|©) ?(?:\(c\)|©)? ?[0-9]{4}[^\n.]*?(?=all rights reserved|[\n.]|\z)|https?://\S*[^\s.]",
        "",
    ),
    ("licence", "license"),
    (" & ", " and "),
)
UNIT_DELIMITER_PATTERN = r"\n|[.!?] +(?=\S)"
GAP_MARKER = "\x00"
# Licence-like lines and sentences are split into passages three ways: at gaps, at gaps or blank lines, and individually.
PASSAGE_DELIMITER_PATTERNS = (r"\x00[\x00\n]*", r"(?:\x00|\n\n)[\x00\n]*", r"[\x00\n]+")
MIN_KNOWN_BIGRAM_RATIO = 0.4
FLOAT_TOLERANCE = 1e-9


def normalise_text(text: Column | str) -> Column:
    """Lowercase the text and apply the normalisation rules, keeping line breaks and punctuation. Null becomes empty."""
    text = F.lower(text_or_empty(text))
    for pattern, replacement in NORMALISATION_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the best ``license``, its ``dice`` score and ``passage``, and all ``licenses`` found for each ``doc_id``.

    Candidate passages are the full ``text``, each licence-like line or sentence, and each paragraph or contiguous
    run of those. A passage matches its best template if their word bigram sets have a Dice coefficient of at least
    ``threshold``. Sets of sizes ``a <= b`` score at most ``2a / (a + b)``, so a passage is only compared with
    templates of a compatible size. Only the templates are broadcast.

    A document's best passage is the one with the most matched bigrams, so a full licence outranks a short notice. Ties
    are broken by the higher coefficient, then by licence name. If nothing matches, as with null and empty texts, the
    three best-match columns are null and ``licenses`` is empty. Rows that share an id, including null, are treated as
    one document. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    min_ratio = threshold / (2 - threshold) - FLOAT_TOLERANCE
    catalog = _build_template_catalog(
        docs, get_builtin_templates() if templates is None else templates
    )
    (vocabulary,) = (
        catalog.select(F.explode("wanted").alias("bigram"))
        .agg(F.collect_set("bigram"))
        .first()
    )
    size_range = F.sequence(
        F.ceil(F.size("wanted") * min_ratio), F.floor(F.size("wanted") / min_ratio)
    )
    templates_by_size = catalog.select("template", F.explode(size_range).alias("size"))

    passage_array = _extract_passages(
        normalise_text("text"), vocabulary, min(MIN_KNOWN_BIGRAM_RATIO, min_ratio)
    )
    passages = docs.select("doc_id", F.explode(passage_array).alias("passage"))
    # Unlike a projection, a generator is not inlined into downstream filters and joins, so it is evaluated only once.
    with_bigrams = passages.select(
        "*", F.explode(F.array(_hash_bigrams("passage"))).alias("bigrams")
    )
    candidates = (
        with_bigrams.filter(
            _known_bigram_ratio(F.col("bigrams"), vocabulary) >= min_ratio
        )
        .withColumn("size", F.size("bigrams").cast("long"))
        .join(F.broadcast(templates_by_size), "size")
        .join(F.broadcast(catalog), "template")
    )
    scored = candidates.selectExpr(
        "*",
        "size(array_intersect(bigrams, wanted)) AS matched",
        "2 * matched / (size + size(wanted)) AS dice",
    )
    has_required_words = (
        F.size(F.array_except("required", shingle_hashes("passage", 1))) == 0
    )
    best_match = F.expr(
        "min_by(struct(-matched, -dice, license, passage, dice), struct(-dice, -matched, license)) AS best"
    )
    matches = scored.filter(
        F.when(F.col("dice") >= threshold - FLOAT_TOLERANCE, has_required_words)
    )
    per_passage = matches.groupBy("doc_id", "passage").agg(best_match)
    # Union with all ids to retain documents that have no match.
    per_document = per_passage.unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    ).groupBy("doc_id")
    result = per_document.agg(
        F.min("best").alias("best"),
        F.sort_array(F.collect_set("best.license")).alias("licenses"),
    )
    return result.select(
        "doc_id", "best.license", "best.dice", "best.passage", "licenses"
    )


def _hash_bigrams(text: Column | str) -> Column:
    return F.array_distinct(shingle_hashes(text, 2, short_texts=False))


def _build_template_catalog(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a DataFrame of numbered templates with their bigram hashes in ``wanted``.

    The templates are passed as literals, so the executors need no Python workers.
    """
    joined = {
        field: GAP_MARKER.join(
            getattr(LicenseTemplate(*template), field) for template in templates
        )
        for field in LicenseTemplate._fields
    }
    zipped = F.arrays_zip(
        *(
            F.split(F.lit(values), GAP_MARKER).alias(field)
            for field, values in joined.items()
        )
    )
    catalog = (
        docs.sparkSession.range(0, 1, 1, 1)
        .select(F.posexplode(zipped).alias("template", "given"))
        .select(
            "template",
            "given.license",
            _hash_bigrams(normalise_text("given.text")).alias("wanted"),
            shingle_hashes(normalise_text("given.required"), 1).alias("required"),
        )
    )
    return catalog.filter(F.size("wanted") > 0)


def _known_bigram_ratio(bigrams: Column, vocabulary: list[int]) -> Column:
    """Return the fraction of ``bigrams`` that occur in any template, or null if ``bigrams`` is empty."""
    is_known = F.expr(
        f"bigram -> bigram IN ({''.join(f'{value}L, ' for value in vocabulary)}NULL)"
    )
    return let(
        bigrams,
        lambda hashes: F.try_divide(
            F.size(F.call_function("filter", hashes, is_known)), F.size(hashes)
        ),
    )


def _extract_passages(
    text: Column, vocabulary: list[int], min_known_ratio: float
) -> Column:
    """Return the full text plus the passages left after masking lines and sentences with too few known bigrams."""

    def mask_unit(unit: Column) -> Column:
        is_unrelated = (
            _known_bigram_ratio(shingle_hashes(unit, 2, short_texts=False), vocabulary)
            < min_known_ratio
        )
        return (
            F.when(is_unrelated, GAP_MARKER)
            .when(unit.rlike(r"[\p{L}\p{N}]"), unit)
            .otherwise("")
        )

    def split_passages(full_text: Column) -> Column:
        masked_text = F.array_join(
            F.transform(F.split(full_text, UNIT_DELIMITER_PATTERN), mask_unit), "\n"
        )
        return let(
            masked_text,
            lambda masked: F.concat(
                F.array(full_text),
                *(F.split(masked, pattern) for pattern in PASSAGE_DELIMITER_PATTERNS),
            ),
        )

    return F.array_distinct(
        F.transform(
            let(text, split_passages), lambda passage: F.btrim(passage, F.lit("\n"))
        )
    )
