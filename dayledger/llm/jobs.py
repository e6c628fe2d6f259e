"""Jobs over the tables of a text collection, each a function of (spark, folder).

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet`` (doc_id,
quality, toxic), ``benchmark.parquet`` (item_id, text) and ``embeddings.parquet`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.llm import (chat, decontamination, filter_audit, language, lines, minhash, negatives, packing, quality,
                           search, simhash, token_files, tokens, toxicity)
from dayledger.llm.samples import id_remainder
from dayledger.session import new_table_path
from dayledger.sources.archive import read_table

PASS_SCORE = 0.3
TOXIC_SCORE = 0.5


def quality_model(spark: SparkSession, folder: str, docs: DataFrame) -> quality.QualityModel:
    """Fitted on the labelled rows of four fifths of the ids."""
    labels = read_table(spark, folder, "labels").where(id_remainder(F.col("doc_id"), 5) != 0)
    return quality.fit_quality(docs, labels)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is worth keeping, with the rows held out from learning marked."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    score = quality.quality_score("text", quality_model(spark, folder, docs))
    return docs.select("doc_id", (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
                       score.alias("score")).withColumn(
        "predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each toxicity category for every document, and whether it counts as toxic. One
    fifth of the ids is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity("text", model).alias("p"))
    return scored.select("doc_id", "held_out", "p.*").withColumn(
        "predicted", (F.col("toxic") >= TOXIC_SCORE).cast("int"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language("text", model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.name").alias("lang_pred"), "l.score")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near copies."""
    return simhash.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", search.whole_numbers("embedding").alias("vector"))
    return search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def find_leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with its edit distance and place."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.find_leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id", "leak.*")


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to binary shards and list what the shards hold."""
    path = new_table_path(spark, "token-ids")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokens.tokenizer_path())
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and sum up what they hold and what carries loss."""
    windows = chat.format_conversations(turns)
    sizes = windows.groupBy("conv_id").agg(F.sum(F.length("text")).alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(
        t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    target = F.array_join("targets", "")
    return (chat.read_conversations(windows).alias("r")
            .join(sizes.alias("s"), F.expr("r.conv_id <=> s.conv_id"))
            .select("r.conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(said, 256).alias("turns_sha256"),
                    F.length(target).cast("long").alias("loss_chars"),
                    F.sha2(target, 256).alias("loss_sha256"), "formatted_chars"))


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that repeat across documents and give a digest of each text that is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs).select(
        "doc_id", F.col("n_lines").cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256"))


def pack_training_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into windows of 1,024 tokens beside similar ones."""
    return packed_pieces(read_table(spark, folder, "documents"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    return packing.pack_documents(docs, tokens.tokenizer_path()).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def audit_text_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes in every order, by language."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def mine_hard_negatives(vectors: DataFrame) -> DataFrame:
    """The hardest negatives of every hundredth vector, for each of its five best positives."""
    rows = vectors.select("vec_id", "label", search.whole_numbers("embedding").alias("vector"))
    return negatives.hard_negatives(rows, rows.where("vec_id % 100 = 0"))


def find_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest id among the similar texts of every document, and whether the document is that one."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return minhash.near_duplicates(docs).withColumn("kept", F.expr("doc_id = component_id"))
