"""Run the operators with production settings on the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from productlake.llm.fill_in_middle import fill_in_middle, restore_original_text
from productlake.llm.hard_negatives import mine_negatives
from productlake.llm.html_text import extract_text
from productlake.llm.licenses import scan_licenses
from productlake.llm.mixing import plan_mix
from productlake.llm.near_duplicates import assign_duplicate_classes
from productlake.llm.neighbours import find_nearest_neighbours
from productlake.llm.packing import tokenize_and_chunk, pack_chunks
from productlake.llm.repeats import find_repeats
from productlake.llm.toxicity import ToxicityModel, train_toxicity
from productlake.llm.workspace import repartition_if_small

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_REPEATS = 2
TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1_024
EOS_TOKEN_ID = 2
NUM_NEIGHBOURS = 10
QUERY_ID_MODULUS = 100
INFILL_SEED = 1
INFILL_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
MIN_REPEAT_BYTES = 100
ANCHOR_ID_MODULUS = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labels in ``data_dir``, excluding the holdout set."""
    return train_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a training mix 1.5 times the size of the corpus, with each document included at most twice."""
    return plan_mix(docs, SOURCE_WEIGHTS, MIX_VOLUME, MAX_REPEATS)


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_and_chunk(
        repartition_if_small(docs), tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_triples(vectors: DataFrame) -> DataFrame:
    """Mine three hard negatives for each of the top five positives of every vector whose id is divisible by 50."""
    return mine_negatives(vectors, F.col("vec_id") % ANCHOR_ID_MODULUS == 0)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix whose source weights cycle through 5, 2 and 1."""
    plan = plan_training_mix(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a classifier trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    score = train_toxicity_model(docs, data_dir).score("text")
    scored = repartition_if_small(docs).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into as few 1,024-token sequences as the search can find."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence texts and notices in each document."""
    return scan_licenses(repartition_if_small(read_table(spark, data_dir, "documents")))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), NUM_NEIGHBOURS
    )


def render_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and format the visible text of every web page."""
    return extract_text(repartition_if_small(read_table(spark, data_dir, "pages")))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class (the lowest id among its exact and near duplicates) and its strongest match."""
    return assign_duplicate_classes(read_table(spark, data_dir, "documents"))


def rearrange_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to 90% of documents and return SHA-256 digests of the output and the restored text."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return fill_in_middle(
        docs, INFILL_SEED, INFILL_PERCENT, SUFFIX_FIRST_PERCENT
    ).select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_original_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings across the corpus and summarise the removed and retained bytes per document."""
    return find_repeats(
        repartition_if_small(read_table(spark, data_dir, "documents")), MIN_REPEAT_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
