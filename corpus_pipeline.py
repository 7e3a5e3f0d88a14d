"""Turn raw documents into packed training sequences: toxicity filtering, near-deduplication, source mixing, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents`` and ``labels``. All stages but
the last return rows of ``docs`` and preserve its schema. See the underlying operators for how nulls, ties and
duplicate rows are handled; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from productlake.llm import queries
from productlake.llm.mixing import apply_mix
from productlake.llm.near_duplicates import drop_near_duplicates
from productlake.llm.toxicity import drop_toxic
from productlake.llm.workspace import Workspace, repartition_if_small


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Null and empty texts get the classifier's lowest score."""
    return drop_toxic(
        repartition_if_small(docs),
        queries.train_toxicity_model(docs, sf_dir),
        queries.TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return apply_mix(docs, queries.plan_training_mix(repartition_if_small(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into training sequences. Repeated documents are packed once per occurrence."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.hold(stage(spark, docs, sf_dir))
        return Workspace(spark).hold(final_stage(spark, docs, sf_dir))
