"""Ready-to-run jobs ``(spark, tables_dir) -> DataFrame`` over the document tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm import collocations as phrases
from edgetally.llm import decontaminate, exact_dedup, jaccard, language_id, licenses, packing, piece_lattice, repeats, secrets, token_files, whitening
from edgetally.llm.texts import read_documents
from edgetally.session import scratch_dir


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_dedup.exact_groups(read_documents(spark, tables_dir))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base rules, their digest, and all spans.

    A span is written ``kind:start:end``; ``base_sha256`` digests those of the base rules.
    """
    base = [rule.kind for rule in secrets.BASE_RULES]
    found = secrets.find_secrets(read_documents(spark, tables_dir))
    in_base = F.filter("spans", lambda s: s.kind.isin(base))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", *map(count, base), F.sha2(joined(in_base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents to token-id files and describe what is read back from them."""
    path = f"{scratch_dir(spark, 'token-ids')}/files"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read_documents(spark, tables_dir), path, tokenizer)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labels is held out for scoring."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = language_id.predict(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of documents that share most 5-word shingles."""
    return jaccard.similar_groups(read_documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain an item of the benchmark, word for word or nearly so."""
    return decontaminate.find_leaks(read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once passages that earlier documents have are removed."""
    found = repeats.repeated_passages(read_documents(spark, tables_dir))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.lower(F.hex("kept_digest")).alias("kept_sha256"))


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they decode to its text."""
    return piece_lattice.encode(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents state in a line, a paragraph or as their whole text."""
    return licenses.find_licenses(read_documents(spark, tables_dir))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding in its decorrelated coordinates, one row per component."""
    stored = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    vectors = whitening.fixed_point(stored, "embedding", scale=64, shift=1_000_000)
    model = whitening.fit(vectors, "embedding")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error, explained = whitening.identity_error(vectors, "embedding", model), (model.variances / model.total).tolist()
    each = whitening.whiten(vectors, "vec_id", "embedding", model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(F.lit(explained).cast("array<double>"), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence and a checksum of its ids."""
    pieces = packing.pack(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language, with the counts they are scored by."""
    return phrases.collocations(read_documents(spark, tables_dir))
