"""The corpus operators over a folder of tables, each with production settings.

Every function takes (spark, tables_dir) and reads whole tables. The results
are keyed by id and carry digests in place of long texts, so two runs can be
compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castdesk.llm import (chat, decontamination, filter_audit, language, manifest, mixing,
                          personal_data, quality_outliers, sharding, topk, toxicity)
from castdesk.llm.near_duplicates import near_duplicate_groups
from castdesk.llm.repeated_passages import remove_repeated_passages


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding, by product of components in 256ths."""
    rows = _table(spark, tables_dir, "embeddings").select(
        "vec_id", F.expr(topk.quantise("embedding")).alias("vector"))
    return topk.nearest_by_product(rows, rows.filter(F.col("vec_id") % 50 == 0), k=5)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Size and digests of each formatted conversation, read back from its formatted string.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The digests cover
    all roles and texts, and the texts under the loss mask.
    """
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    read = formatted.select("conv_id", "formatted", "spans",
                            chat.read_turns(F.col("formatted")).alias("turns"))
    learnt = F.transform(F.filter("spans", lambda s: s["learn"]), lambda s: chat.unescape(
        F.col("formatted").substr(s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int"))))
    loss = F.array_join(learnt, "")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document inside a benchmark passage of 10 words, and the items found."""
    found = decontamination.find_contamination(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), window=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    docs = _table(spark, tables_dir, "documents")
    plan = mixing.plan_mix(docs.select("doc_id", "source",
                                       mixing.word_count(F.col("text")).alias("size")),
                           weights=(5, 2, 1), total_share=1.5, most_copies=2.0)
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard, of 16 with nearly equal bytes, and the place in it of each document."""
    sizes = sharding.document_sizes(_table(spark, tables_dir, "documents"))
    placed = sharding.assign_shards(sizes, 16, ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"), words=4, percent=80)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of each document: counts per kind, digest of pattern finds, all spans."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents"))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    counts = [counted(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that repeat anywhere."""
    left = remove_repeated_passages(_table(spark, tables_dir, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("kept"), 256).alias("kept_sha256"))


def _fold(folds: int):
    """A document's fold by its id, so that whole documents are held out of learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels of four folds out of five."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    grammar = toxicity.learn_grammar(docs, labels.filter(_fold(5) != 0))
    scored = toxicity.score_toxicity(docs.withColumn("held_out", F.coalesce(
        _fold(5) == 0, F.lit(False))), grammar)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learnt from the languages of three folds out of four."""
    docs = _table(spark, tables_dir, "documents")
    model = language.learn_languages(docs.filter(_fold(4) != 2).select("text", "lang"),
                                     language.read_pieces())
    found = language.identify_language(docs.select("doc_id", "text", F.coalesce(
        _fold(4) == 2, F.lit(False)).alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's leaf, proof and root in the manifest, and whether it still verifies.

    For about every 7th id, the check gets a copy whose ``n_chars`` is one too high,
    which must not verify.
    """
    docs = _table(spark, tables_dir, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = [F.col("n_chars") + 1 if at == 3 else c for at, c in enumerate(columns)]
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    proved = manifest.dataset_manifest(docs.select(
        "doc_id", "lang", manifest.leaf_digest(*columns).alias("leaf"),
        F.when(chosen, manifest.leaf_digest(*altered)).alias("altered")), "lang", ["doc_id"])
    folded = manifest.fold(F.coalesce("row.altered", "row.leaf"), F.col("path"))
    return proved.select(
        "row.doc_id", "row.leaf", "subroot", "root",
        F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source, in all 120 orders."""
    counts = filter_audit.count_failures(spark, f"{tables_dir}/documents.parquet",
                                         _table(spark, tables_dir, "labels"))
    return filter_audit.audit_orders(counts)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document and whether it passes the quality rules."""
    return quality_outliers.judge_quality(_table(spark, tables_dir, "documents")).select(
        "doc_id", *quality_outliers.COUNTS, "base_failed", "kept", "distance")
