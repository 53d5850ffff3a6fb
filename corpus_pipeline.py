"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns
documents with the same columns; the last returns packed pieces. ``run`` writes
every stage's result to the shared checkpoint folder and reads it again, so a
lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm.language import UNKNOWN, language_samples, predict_language
from barcast.llm.line_dedup import remove_repeated_lines
from barcast.llm.mixing import mixed_documents
from barcast.llm.ngram_join import one_per_group
from barcast.llm.packing import pack_documents
from barcast.llm.storage import BATCH_ROWS, limit_text_batches, setting, stored
from barcast.sources.tables import read_table


def readable(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Set each document's language to the one its text is in, learned from all labels; documents without any letter go.

    Labels can be missing or wrong. They stay only where nothing was learned. The mix depends on the language.
    """
    limit_text_batches(spark)
    found = F.nullif(predict_language(F.col("text"), language_samples(docs))["lang"], F.lit(UNKNOWN))
    return docs.where(F.col("text").rlike(r"\p{L}")).withColumn("lang", F.coalesce(found, "lang"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that an earlier document or line already has; documents that have nothing left go."""
    limit_text_batches(spark)
    return measured(remove_repeated_lines(docs)).where(F.col("text").rlike(r"\S"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_per_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Weigh sources within each language; documents repeat as often as the mix takes them."""
    return measured(mixed_documents(docs, within="lang"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay out the documents' tokens in training sequences."""
    return pack_documents(docs)


def measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with changed texts."""
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.length("text").cast(kind))


STAGES = [
    ("language", readable),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    with setting(spark, BATCH_ROWS, spark.conf.get(BATCH_ROWS)):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
