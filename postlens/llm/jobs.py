"""Runnable corpus jobs over the tables of one data folder.

Each takes ``(spark, data_dir)`` and returns a DataFrame with one row per
document (or page) unless its docstring says otherwise. The work is done by
the operators of this package; the jobs choose parameters and columns.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import decontaminate, extract, langid, mixing, ppm, quality, records, repeats, secrets, sharding, simhash
from postlens.runtime import workspace


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts, the base rule and the learned quality verdict of every document."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    return quality.judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.col("quality").alias("quality_probability"),
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with 1.5 times all words takes."""
    mix = mixing.Mix(_documents(spark, data_dir), F.array("source"))
    rows = [(s, mix.sizes[s], mix.targets[s]) for s in mix.sizes]
    sources = spark.createDataFrame(rows, "source string, source_size long, target double")
    taken = mix.taken().withColumn("source", F.get("pattern", F.lit(0)))
    same = taken["source"].eqNullSafe(sources["source"])
    return taken.join(F.broadcast(sources), same).select(
        "doc_id", "size", "source_size", "target", "taken", taken["source"]
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 contiguous shards of nearly equal bytes."""
    return sharding.assign(_documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(_documents(spark, data_dir), shingle=3, distance=2).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontaminate.find_items(_documents(spark, data_dir), items)


def _fold(parts: int) -> Column:
    """A document's fold out of ``parts``, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract.main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from models learned on four folds of five.

    Documents without an id are in a fold that is learned from.
    """
    docs = _documents(spark, data_dir)
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    languages = langid.fit(docs.where(~held_out))
    return langid.identify(docs, languages).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "fits"
    )


def token_records(
    spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", tokenizer_dir: str | None = None
) -> DataFrame:
    """Write every document's token ids as binary records and describe what the files hold.

    The tokenizer is read from ``tokenizer_dir``, by default the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    definition = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer).read_text()
    folder = workspace(spark, "records")
    return records.digests(records.write(_documents(spark, data_dir), folder, definition), folder)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, under models learned on six folds of seven.

    Documents without an id are in a fold that is learned from.
    """
    held_out = F.coalesce(_fold(7) == 2, F.lit(False))
    texts = _documents(spark, data_dir).select(
        "doc_id", "text", held_out.alias("held_out"), (~held_out).alias("train")
    )
    return ppm.score(texts)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    return repeats.remove_repeats(_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds secrets: counts and a digest of those of known form, and all of them."""
    found = secrets.find(_documents(spark, data_dir).select("doc_id", "text")).drop("text")
    known = [kind.name for kind in secrets.KNOWN]
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, name))).cast("long").alias(f"n_{name}") for name in known
    ]
    digest = F.sha2(secrets.listed(F.col("secrets"), lambda s: s["kind"].isin(known)), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), secrets.listed(F.col("secrets")).alias("spans"))
