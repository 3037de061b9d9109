"""From raw documents to a training mix.

Toxic documents go, one document of each near-duplicate group stays, documents
that hold test items go, personal data is replaced, and the rest is mixed by
source.  Each stage's result is written and read again by the next one, so a
lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import leakage, mixing, privacy, queries, simhash, toxicity
from ordermart.llm.tables import saved


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text scores as toxic go.  NULL texts count as empty; without
    labels to learn from, all stay."""
    return toxicity.drop_toxic(docs, queries.toxicity_weights(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays, the one with the
    smallest doc_id.  Texts without words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a test item go; NULL texts hold none."""
    return leakage.drop_contaminated(docs, queries.read(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data becomes surrogates, and n_chars follows the new text; a NULL text stays NULL."""
    masked = privacy.replace_personal_data(docs, queries.SURROGATE_KEY)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every source's documents come as often as its share asks for; documents without a source are one source."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("test items", drop_test_items),
    ("personal data", replace_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the ``documents`` in ``sf_dir``."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
