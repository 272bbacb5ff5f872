"""Corpus jobs over a folder of tables: one function per job, ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (
    conversation_repair,
    decontamination,
    fingerprints,
    line_dedup,
    packing,
    periodic_runs,
    private_data,
    simhash,
    similarity_join,
    token_archive,
    token_counts,
    toxicity,
)
from shopflow.llm.segments import tokenizer_path
from shopflow.session import fresh_dir


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def token_archive_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the corpus as a token archive and check it by reading every document back."""
    path = fresh_dir(spark, "token-archive")
    token_archive.write_archive(documents(spark, base_dir), path, tokenizer_path("byte_bpe_50k.json"))
    stored = token_archive.read_documents(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the corpus into training sequences of 2048 tokens."""
    packed = packing.pack_documents(documents(spark, base_dir), tokenizer_path("word_bpe_49k.json"), capacity=2048)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, base_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_path("byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def is_held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by id, never used to learn from labels."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of each document from a lexicon learned on labels outside the held-out fifth."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~is_held_out())
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs, labels), "score")
    return scored.select(
        "doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that each document loses because an earlier document has them, and a digest of what stays."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs, min_chars=10)
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of documents with at least three quarters of their word shingles in common."""
    return similarity_join.similar_groups(documents(spark, base_dir), percent=75)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    return decontamination.benchmark_leaks(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def fingerprint_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How fingerprints follow an edit: each text against itself with its second half from the next document."""
    docs = documents(spark, base_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = fingerprints.with_next(fingerprints.with_fingerprint(docs, "text", "marks"), ["text", "marks"])
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    docs = fingerprints.with_fingerprint(docs.withColumn("edited", edited), "edited", "edited_marks")
    return docs.select(
        "doc_id",
        n.cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text("marks").alias("fingerprint"),
        fingerprints.as_text("edited_marks").alias("edited_fingerprint"),
        fingerprints.likeness("marks", "edited_marks").alias("near_edited"),
        fingerprints.likeness("marks", "next_marks").alias("near_next"),
    )


def documents_with_private_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts and places of the fixed patterns, and all spans found."""
    found = private_data.find_private_data(documents(spark, base_dir).select("doc_id", "text"))
    kinds = F.array(*[F.lit(kind) for kind in (*private_data.PATTERNS, *private_data.CANDIDATES)])
    place = lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["kind"], s["end"]))
    counts = [
        F.size(private_data.of_kind("base", number)).cast("bigint").alias(f"n_{kind}")
        for number, kind in enumerate(private_data.PATTERNS)
    ]
    return found.select(
        "doc_id", *counts,
        F.sha2(F.array_join(F.transform("base", place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(F.sort_array(F.concat(bare("base"), bare("added"))), place), ",").alias("spans"),
    )


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of documents whose fingerprints differ in three bits at most."""
    found = simhash.near_copies(documents(spark, base_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document how many runs of repeated words it has, the longest of them, and digests of all runs and of what stays.

    Of equally long runs, the one that starts first counts, then the one with the smaller period. Without runs,
    the longest is null.
    """
    longest = lambda run: F.struct(-run["length"], run["start"], run["period"])
    first = F.array_min(F.transform("runs", longest))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = periodic_runs.periodic_runs(docs).withColumn("first", first)
    length, period = -F.col("first.col1"), F.col("first.period")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.col("first.start").alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repair_report(messages: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every conversation in ``conv_ids``.

    Conversations without messages have no faults and an empty text.
    """
    found = conversation_repair.repaired_conversations(messages)
    text = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    all_ids = conv_ids.select(F.col("conv_id").cast("bigint")).distinct()
    return all_ids.join(found, "conv_id", "left").select(
        "conv_id", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce(text, F.lit("")), 256).alias("repaired_sha256"),
    )
