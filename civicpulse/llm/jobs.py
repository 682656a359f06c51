"""The corpus operators applied to the stored tables with production parameters.

Every job takes the session and the folder of the tables and returns one row per document,
page or vector.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm import (
    bpe, cover_tree, language, licences, mixing, passages, phrases, quality, repetitions, sampling, simhash, text_rules,
    toxicity, warc,
)
from civicpulse.plans.scratch import checkpointed, scratch_dir
from civicpulse.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

LEAST_QUALITY = 0.3
LEAST_TOXICITY = 0.2
# Words that tell the kind of a document labelled toxic: slurs on a person, and contempt.
INSULTS = "clown idiot loser moron stupid"
CONTEMPT = "disgusting pathetic scum trash worthless"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that name theirs."""
    docs = documents(spark, tables_dir)
    held_out = sampling.remainder("doc_id", 4) == 2
    model = language.train_language_model(docs.where(~held_out))
    found = language.predicted_language(docs, model)
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of each document's token ids and of the text decoded from them."""
    ranks = bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    tokenizer = bpe.BpeTokenizer(spark, ranks)
    encoded = documents(spark, tables_dir).select("doc_id", tokenizer.round_trip("text").alias("both")).select("doc_id", "both.*")
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of words, symbols and repetitions of each document, and whether the quality rules keep it."""
    return text_rules.apply_rules(documents(spark, tables_dir)).select("doc.doc_id", "found.*")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and the group of near copies of each document."""
    groups = simhash.near_duplicate_groups(documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from four fifths of the labels."""
    docs = documents(spark, tables_dir)
    held_out = sampling.remainder("doc_id", 5) == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    labels = sampling.about(labels.where("quality is not null").select("doc_id", F.col("quality").alias("label")),
                            "doc_id", quality.TRAINING_ROWS)
    model = quality.train_quality_model(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality_probability(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int")))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A chain of insults, contempt and toxicity in general.

    The labels only say whether a document is toxic; the first two categories are the toxic
    documents that use one of their words.
    """
    labels = sampling.about(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id", toxicity.TRAINING_ROWS)
    sample = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")

    def says(words: str):
        named = F.coalesce(F.lower("text").rlike(rf"\b({words.replace(' ', '|')})\b"), F.lit(False))
        return ((F.col("toxic") == 1) & named).cast("int")

    return toxicity.train_toxicity_model(
        sample.withColumns({"insult": says(INSULTS), "contempt": says(CONTEMPT)}), ("insult", "contempt", "toxic"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of each toxicity category for each document, and whether it counts as toxic."""
    docs = documents(spark, tables_dir)
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", toxicity.toxicity_probabilities(docs, model).alias("found"))
            .select("doc_id", (F.col("found.toxic") >= LEAST_TOXICITY).alias("toxic"), F.col("found.toxic").alias("score"),
                    F.col("found.insult").alias("insult"), F.col("found.contempt").alias("contempt")))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and sentences found in each document."""
    found = licences.find_licences(documents(spark, tables_dir))
    base = F.filter("places", lambda p: p["phrase"])
    starts = F.transform("base", lambda p: p["start"].cast("long"))

    def labels(places: str):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return (found.withColumn("base", base)
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("base").cast("long").alias("n_base"),
                    F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                    labels("base").alias("base_labels"), labels("places").alias("labels"),
                    F.coalesce(F.array_max(F.transform("places", lambda p: p["agreement"])), F.lit(0.0)).alias("score")))


SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that holds one and a half times all words."""
    return mixing.mix_sources(documents(spark, tables_dir), SOURCE_WEIGHTS, MIX_SHARE)


WARC_SPLIT_BYTES = 4 << 20


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the checkpoint folder and list the records read back from them."""
    folder = scratch_dir(spark, "warc")
    archives = checkpointed(warc.write_archives(read_table(spark, tables_dir, "pages"), folder))
    return warc.read_archives(archives, WARC_SPLIT_BYTES).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


LEAST_COSINE = 0.95


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many near-equal vectors each embedding has, and whether it is the one of its group to keep."""
    found = cover_tree.similar_vectors(read_table(spark, tables_dir, "embeddings"), cosine=LEAST_COSINE)
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        (F.col("component") == F.col("vec_id")).alias("kept"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one has in a passage of 13, and a digest of the rest."""
    found = passages.remove_repeated_passages(documents(spark, tables_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_repetitions(docs: DataFrame) -> DataFrame:
    """The number of periodic runs in each document, the longest one, and digests of all runs and of the collapsed text."""
    found = docs.select("doc_id", repetitions.repetitions("text").alias("found")).select("doc_id", "found.runs", "found.collapsed")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shortness"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start",
                    (-F.col("longest.shortness")).alias("length"), "longest.period",
                    F.expr("1000 * -longest.shortness div longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language."""
    return phrases.collocations(documents(spark, tables_dir)).select(
        F.col("language").alias("lang"), "rank", "phrase", F.col("count").alias("a"), F.col("left").alias("l"),
        F.col("right").alias("r"), F.col("words").alias("n"), "score")
