"""The corpus operators applied to whole tables with their usual settings.

Every function takes a session and a table folder.  ``documents`` has
``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has ``doc_id`` and
``quality``; ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from knockwise.llm import (
    chat,
    exact_dedup,
    language,
    mixing,
    packing,
    prefix_trie,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_alignment,
    toxicity,
    vectors,
)
from knockwise.llm.common import read_table, save, save_table, text_or_empty

ACCEPTED_QUALITY = 0.3
ACCEPTED_TOXICITY = 0.7


def _fold(folds: int) -> Column:
    """Deals documents to folds by id, so that models can be judged on rows they never saw."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out third."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(3) == 1
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id",
        "held_out",
        F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )


def mark_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the id of the equal one that stays."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return exact_dedup.find_copies(docs).select(
        "doc_id", "copies.keep_id", "copies.group_size", "copies.kept", "text_sha256"
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The batch and position of every piece of every document."""
    return packing.pack(read_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "piece", "length", "padded_length", "batch_id", "position"
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    sizes = save(mixing.document_sizes(read_table(spark, folder, "documents")))
    plan = mixing.plan_mix(sizes, mixing.repeating_weights(sizes, (5, 2, 1)), share=1.5)
    return mixing.taken_copies(sizes, plan).select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "rate",
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, from a model that never saw the held-out fifth's labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    described = save(quality.add_figures(docs))
    labels = read_table(spark, folder, "labels").where((_fold(5) != 0) & F.col("quality").isNotNull())
    labelled = described.join(labels.select("doc_id", F.col("quality").alias("good")), "doc_id")
    scored = quality.add_scores(described, quality.train(labelled))
    return scored.select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED_QUALITY).cast("int").alias("predicted"),
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and verdicts of the secrets in every document."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    always = secret_scan.KINDS[:3]
    base = F.filter("findings", lambda f: f["kind"].isin(*always))

    def spans(findings: Column | str) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    return found.select(
        F.col("id").alias("doc_id"),
        *(count(kind).alias(f"n_{kind}") for kind in always),
        F.sha2(spans(base), 256).alias("base_sha256"),
        spans("findings").alias("spans"),
        F.size(F.filter("findings", lambda f: f["live"])).cast("long").alias("n_live"),
    )


def group_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document, with bytes near equal and equal texts together."""
    return sharding.shard_index(read_table(spark, folder, "documents"), shards=8).select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Figures of every formatted conversation, read back from the formatted text.

    ``conversations`` has one row per finished message: ``conv_id``, ``turn``,
    ``role`` and ``text``.  Each becomes the only event of its message; rows
    that share a turn are messages of their own.
    """
    nth = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    events = conversations.select(
        F.col("conv_id").alias("conversation"),
        F.struct("turn", nth.alias("nth")).alias("message"),
        F.lit(0).cast("long").alias("sequence"),
        F.lit("start").alias("kind"),
        "role",
        "text",
    )
    rendered = chat.render(chat.fold_events(events)).withColumn("formatted", chat.formatted())
    read = rendered.withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn("learned", chat.learned_text())
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-duplicates and group of every embedding."""
    found = vectors.near_duplicates(read_table(spark, folder, "embeddings"), least=0.9)
    return found.withColumnRenamed("id", "vec_id")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out third's labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read_table(spark, folder, "labels").where(_fold(3) != 1))
    return toxicity.judge(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPTED_TOXICITY).cast("int").alias("predicted"),
        "sentences",
    )


def align_tokenizers(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model correspond in every document.

    ``tokenizer_dir`` holds both tokenizers' files and defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    where = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pair = token_alignment.read_tokenizers(spark, f"{where}/byte_bpe_50k.json", f"{where}/piece_bpe_32k.model")
    aligned = token_alignment.align(read_table(spark, folder, "documents"), pair)

    def tokens(side: str) -> Column:
        return F.aggregate("groups", F.lit(0).cast("long"), lambda n, g: n + F.size(g[side]))

    def listed(ids: Column) -> Column:
        return F.array_join(ids.cast("array<string>"), ",")

    text = F.array_join(F.transform("groups", lambda g: F.concat(listed(g["a"]), F.lit("|"), listed(g["b"]))), ";")
    described = aligned.select(
        F.col("id").alias("doc_id"),
        tokens("a").alias("n_a"),
        tokens("b").alias("n_b"),
        F.size("groups").cast("long").alias("n_groups"),
        F.when(F.size("groups") > 0, F.sha2(text, 256)).otherwise("").alias("groups_sha256"),
        "links",
    )
    return token_alignment.weigh_links(described)


def share_beginnings(conversations: DataFrame, container: int = 10_000) -> DataFrame:
    """The trie of the beginnings that conversations share, with the members that end at every node.

    ``conversations`` has ``conv_id`` and ``turns``, an array of ``role`` and ``text``.
    """
    paths = save_table(prefix_trie.add_paths(conversations, id_col="conv_id"))
    nodes = prefix_trie.build_trie(paths, container=container)
    ends = prefix_trie.list_digests(paths, "ends_at", "conv").withColumnRenamed("key", "ends_at")
    return nodes.join(ends, "ends_at", "left").select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.col("parent_conv").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
