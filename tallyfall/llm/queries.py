"""Queries that run each corpus operator on full tables with its production settings.

``data`` holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text). The classifiers hold out a fixed fold of the documents for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfall.errors import ConfigurationError
from tallyfall.functions.numbers import or_zero
from tallyfall.llm.chat import (
    format_conversations,
    masked_text,
    parse_turns,
    text_parts,
)
from tallyfall.llm.decontamination import Decontamination
from tallyfall.llm.language import LanguageIdentifier
from tallyfall.llm.mixing import SourceMix, cyclic_weights
from tallyfall.llm.near_duplicates import NearDuplicates
from tallyfall.llm.quality_neighbours import NeighbourClassifier
from tallyfall.llm.quality_rules import QualityRules
from tallyfall.llm.sharding import MAX_SHARD_BYTES, write_shards
from tallyfall.llm.token_shards import TokenShards
from tallyfall.llm.toxicity import ToxicityClassifier
from tallyfall.sources import PathOrTables, open_tables
from tallyfall.sources.scratch import create_scratch_dir

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5


def standard_mix() -> SourceMix:
    """Return a mix of 1.5x the corpus word count, with source weights 3, 1 and 2 and a mild bias to long documents."""
    return SourceMix(
        cyclic_weights(3, 1, 2),
        scale=1.5,
        max_copies=2,
        preference=lambda size: F.log2(size + 2),
    )


def source_mix(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    mixed = standard_mix().with_copies(open_tables(spark, data)["documents"])
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned quality rules."""
    tables = open_tables(spark, data)
    docs = tables["documents"].select("doc_id", "text")
    return QualityRules().fit(docs, tables["labels"]).apply(docs).drop("text")


def document_shards(
    spark: SparkSession,
    data: PathOrTables,
    output: str | None = None,
    max_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Write the documents as shards of at most ``max_bytes`` of text, and read back their shard assignments."""
    written = write_shards(
        open_tables(spark, data)["documents"],
        output or _scratch_output_path(spark),
        max_bytes,
    )
    return written.select(
        "doc_id", "shard", or_zero(F.octet_length("text")).cast("long").alias("n_bytes")
    )


def benchmark_leaks(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return the benchmark items found in each document and their maximum shingle containment."""
    tables = open_tables(spark, data)
    matched = Decontamination().with_matches(
        tables["documents"].select("doc_id", "text"), tables["benchmark"]
    )
    return matched.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        or_zero(F.array_max("matches.containment")).alias("containment"),
        F.col("matches.item_id").alias("item_ids"),
    )


def near_duplicate_groups(
    spark: SparkSession, data: PathOrTables, width: int = 4
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return NearDuplicates(width).groups(open_tables(spark, data)["documents"])


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text``, then hash the turns and loss-masked text parsed from the output.

    Digests that match the source's prove that formatting neither dropped nor added content. Hashing is sequential,
    so unlike formatting it collects each conversation into one row. Both steps share one shuffle on ``conv_id``.
    """
    formatted = format_conversations(
        conversations.repartition("conv_id").withColumn("parts", text_parts("text"))
    )
    parsed = formatted.withColumn("turns", parse_turns(F.col("text")))
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    segment = F.struct(
        F.isnull("segment"),
        "segment",
        "page",
        F.array_join(lines, "").alias("turns"),
        masked_text(F.col("text"), F.col("loss_spans")).alias("loss"),
    )
    per_conversation = parsed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(segment)).alias("segments"),
        F.sum(F.size("turns")).alias("n_turns"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum(F.size("attachments")).alias("n_attachments"),
        F.sum("expanded_tokens").alias("expanded_tokens"),
    )
    loss_text = F.array_join("segments.loss", "")
    return per_conversation.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("segments.turns", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
        "expanded_tokens",
    )


def quality_scores(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Score each document's quality with the k-nearest-neighbours classifier, holding out 25% of the labels."""
    tables = open_tables(spark, data)
    held_out = _in_fold(2, of=4)
    classifier = NeighbourClassifier.fit(
        tables["documents"], tables["labels"].where(~held_out)
    )
    return _with_prediction(
        classifier.apply(tables["documents"]), held_out, QUALITY_THRESHOLD
    )


def document_languages(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Predict each document's language, training on the ``lang`` of 75% of the documents."""
    docs = open_tables(spark, data)["documents"]
    held_out = _in_fold(2, of=4)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).apply(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_classifier(spark: SparkSession, data: PathOrTables) -> ToxicityClassifier:
    """Train the toxicity classifier on 80% of the labels."""
    tables = open_tables(spark, data)
    return ToxicityClassifier.fit(
        tables["documents"], tables["labels"].where(~_toxicity_held_out())
    )


def toxicity_scores(spark: SparkSession, data: PathOrTables) -> DataFrame:
    """Return the probability that each document is toxic."""
    scored = toxicity_classifier(spark, data).apply(
        open_tables(spark, data)["documents"]
    )
    return _with_prediction(scored, _toxicity_held_out(), TOXICITY_THRESHOLD)


def write_checked_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write documents as token shards, and read back each document's offset, token count and checksum.

    The tokenizer defaults to ``TOKENIZER_NAME`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    if not tokenizer_file and "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError("pass a tokenizer file, or set TOKENIZER_DIR")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    shards = TokenShards.write(
        docs,
        output or _scratch_output_path(docs.sparkSession),
        tokenizer_file,
        END_OF_DOCUMENT,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def token_checksums(
    spark: SparkSession,
    data: PathOrTables,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Run ``write_checked_tokens`` on all documents."""
    return write_checked_tokens(
        open_tables(spark, data)["documents"], output, tokenizer_file
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _toxicity_held_out() -> Column:
    return _in_fold(0, of=5)


def _with_prediction(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _scratch_output_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'corpus')}/shards"
