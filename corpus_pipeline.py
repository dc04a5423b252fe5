"""Turn raw documents into training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output, and the data directory containing the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import decontamination, mixing, sharding, simhash, toxicity
from shelfwise.llm.queries import train_toxicity_model
from shelfwise.llm.tables import read_corpus_table
from shelfwise.operators.balancing import spread
from shelfwise.sources.storage import new_scratch_path, write_and_read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents classified as toxic.

    Each row is scored independently on its full text. Null or empty text scores the same as text with no toxic words.
    """
    return toxicity.drop_toxic(spread(docs), train_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Null and empty texts form a single group."""
    return simhash.drop_near_duplicates(spread(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains a benchmark passage. Rows with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance the sources, treating null as its own source. Rows may be dropped or repeated."""
    return mixing.plan_mixture(spread(docs)).apply(docs, columns=())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``slot`` and ``shard``, then repartition by shard. Equal ids, including nulls, share a shard."""
    return sharding.repartition_by_shard(sharding.assign_shards(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
