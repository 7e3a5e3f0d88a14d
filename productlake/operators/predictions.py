"""Impute values missing from scraped data: categories for products without breadcrumbs, and review ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from productlake.functions.paths import IS_PATH_MISSING
from productlake.functions.text import distinct_words
from productlake.operators.bayes import NaiveBayes
from productlake.operators.keyed import first_per_key, lookup_join
from productlake.session import run_in_parallel
from productlake.sources.files import materialize

# A word's vote weight is its precision raised to VOTE_EXPONENT, so one discriminative word outweighs many weak ones.
# Precision is smoothed by adding VOTE_SMOOTHING pseudo-counts for the word in other categories.
VOTE_EXPONENT = 4
VOTE_SMOOTHING = 3

# Pseudo-count added to each word, spread across ratings according to the overall rating distribution.
RATING_SMOOTHING = 30


def find_uncategorised_products(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return the earliest record without breadcrumbs for each product that is not yet stored."""
    uncategorised = records.filter(
        f"item_id IS NOT NULL AND {IS_PATH_MISSING}"
    ).selectExpr(
        "item_id",
        "item_name",
        "description AS item_description",
        "scraped_at",
        "scrape_id",
    )
    return first_per_key(uncategorised, ["item_id"], ["scraped_at", "scrape_id"]).join(
        products, "item_id", "left_anti"
    )


def suggest_categories(
    training_df: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Predict each product's category from its name and description; return item_id, ``columns`` and suggested_cat_id.

    Each word votes for its most frequent category in ``training_df``. Products with no known words fall back
    to the most common category. Vote weights are integers, so their sum does not depend on row order.
    """
    words = distinct_words("item_name", "item_description")
    word_votes = (
        training_df.select("granular_cat_id", F.explode(words).alias("word"))
        .groupBy("word", "granular_cat_id")
        .count()
        .groupBy("word")
        .agg(
            F.expr(
                "min_by(granular_cat_id, struct(-count, granular_cat_id)) AS category"
            ),
            F.expr(
                f"bigint(1e9 * pow(max(count) / (sum(count) + {VOTE_SMOOTHING}), {VOTE_EXPONENT})) AS weight"
            ),
        )
    )
    fallback_category = (
        training_df.groupBy("granular_cat_id")
        .count()
        .selectExpr("min_by(granular_cat_id, struct(-count, granular_cat_id))")
    )
    return (
        lookup_join(
            products.select("item_id", *columns, F.explode_outer(words).alias("word")),
            word_votes,
            ["word"],
        )
        .groupBy("item_id", *columns, "category")
        .agg(F.expr("sum(weight) AS weight"))
        .groupBy("item_id", *columns)
        .agg(F.expr("max_by(category, struct(weight, category)) AS category"))
        .select(
            "item_id",
            *columns,
            F.coalesce("category", fallback_category.scalar()).alias(
                "suggested_cat_id"
            ),
        )
    )


def estimate_ratings(
    training_df: DataFrame, reviews: DataFrame, *columns: str
) -> DataFrame:
    """Return review_id, ``columns`` and estimated_rating, the expected rating given the words of the title and text.

    ``training_df`` holds rated reviews. The naive Bayes model is language-agnostic and learns its vocabulary from them.
    """
    words = distinct_words("review_title", "review_text")
    word_counts = training_df.select(
        F.expr("review_rating AS label"), F.explode(words).alias("feature")
    )
    word_counts = word_counts.groupBy("label", "feature").agg(
        F.expr("count(*) AS occurrences")
    )
    model, class_counts = run_in_parallel(
        reviews.sparkSession,
        lambda: NaiveBayes(
            materialize(word_counts), smoothing=lambda share: RATING_SMOOTHING * share
        ),
        lambda: training_df.selectExpr(
            *(f"count_if(review_rating = {rating})" for rating in range(1, 6))
        ).first(),
    )
    mean_rating = (
        sum(rating * count for rating, count in enumerate(class_counts, 1))
        / sum(class_counts)
        if any(class_counts)
        else None
    )
    keys = ["review_id", *columns]
    scored = model.log_likelihoods(
        reviews.select(*keys, words.alias("features")), keys
    ).withColumns(
        {
            "stars": F.lit(model.labels).cast("array<int>"),
            "sizes": F.lit([class_counts[rating - 1] for rating in model.labels]).cast(
                "array<bigint>"
            ),
            "mean": F.lit(mean_rating).cast("double"),
        }
    )
    with_odds = scored.withColumn(
        "odds",
        F.expr("zip_with(scores, sizes, (s, n) -> n * exp(s - array_max(scores)))"),
    )
    expected_rating = """aggregate(zip_with(odds, stars, (o, s) -> o * s), 0D, (total, x) -> total + x)
        / aggregate(odds, 0D, (total, x) -> total + x)"""
    return with_odds.selectExpr(
        *keys, f"round(coalesce({expected_rating}, mean), 6) AS estimated_rating"
    )
