"""From raw documents to token shards, in five stages.

Each stage is a function of ``(spark, docs, tables_dir)`` and works on what the one before
it kept. ``run`` applies them to the stored documents, writing every result as Parquet into
the checkpoint folder, so that a lost executor never costs more than the stage at work.

Documents may share an id or have none, so the first stage numbers the rows it keeps, and
later ones tell them apart by that number. Its column is marked in the table's schema and takes
a name that the documents don't use, whatever columns they have.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm import bpe, jobs, mixing, simhash, text_rules, toxicity
from civicpulse.plans.scratch import checkpointed, scratch_dir
from civicpulse.sources.tables import read_table

_MARK = "numbers the rows of the pipeline"


def unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it in any spelling."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def row_column(docs: DataFrame) -> str | None:
    """The column in which an earlier stage has numbered the rows."""
    return next((field.name for field in docs.schema if field.metadata.get(_MARK)), None)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a distinct number in each row; it only stays the same once the rows are written."""
    docs = docs.drop(*filter(None, [row_column(docs)]))
    return docs.select("*", F.monotonically_increasing_id().alias(unused(docs, "row_number"), metadata={_MARK: True}))


def with_row_numbers(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` as they are if an earlier stage has numbered them, else numbered and written; and the numbers' column."""
    docs = docs if row_column(docs) else checkpointed(numbered(docs))
    return docs, row_column(docs)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or have an unusual perplexity for their language."""
    return numbered(text_rules.apply_rules(docs).where("found.kept").select("doc.*"))


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity chain finds toxic."""
    model = jobs.toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity_probabilities(docs, model)["toxic"] < jobs.LEAST_TOXICITY)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, rows without an id last."""
    docs, row = with_row_numbers(docs)
    groups = simhash.near_duplicate_groups(docs, key=row).select(F.col(row).alias("row"), F.col("component").alias("group"))
    ids = docs.select(F.col(row).alias("row"), "doc_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = ids.join(groups, "row").groupBy("group").agg(F.min_by("row", order).alias(row))
    return docs.join(kept.select(row), row, "left_semi").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    docs, row = with_row_numbers(docs)
    mix = mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, key=row)
    times = unused(docs, "times")
    copies = mix.where("copies > 0").select(row, F.sequence(F.lit(1), "copies").alias(times))
    return docs.join(copies, row).withColumn(times, F.explode(times)).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids as packed unsigned 32-bit integers, with proof that they decode to its text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE))
    tokenizer = bpe.BpeTokenizer(spark, ranks)
    encoded = docs.select("doc_id", "lang", "source", "text", tokenizer.round_trip("text").alias("both"))
    same = F.col("both.decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens"),
                          same.alias("decodes"), F.col("both.ids").alias("token_ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs, folder = jobs.documents(spark, tables_dir), scratch_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
