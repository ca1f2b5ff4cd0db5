"""Jobs that apply each operator to a full table and return one row of metrics or digests per item.

The data directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``pages``
(page_id, url) and ``conversations`` (conv_id, turn, role, text), each stored as ``<name>.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, expr, length, sha2

from gradewell.llm import packing, quality_classifier, suffix_dedup
from gradewell.llm.additive_model import AdditiveModel
from gradewell.llm.byte_bpe import TOKEN_ID_DTYPE, ByteBpe, encode_texts
from gradewell.llm.chat import ChatFormat, format_chats
from gradewell.llm.exact_dedup import mark_exact_duplicates
from gradewell.llm.near_dedup import find_near_duplicate_groups
from gradewell.llm.quality_rules import apply_quality_rules
from gradewell.llm.rows import text_bytes
from gradewell.llm.sharding import assign_shards
from gradewell.llm.shingles import SimilarityConfig
from gradewell.llm.url_filter import classify_urls, classify_urls_by_table
from gradewell.sources.tables import open_table, require_columns

# Default allowlist and blocklist of domains and path prefixes.
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
# Hold out one in four labelled documents to evaluate the quality model.
FOLDS, HELD_OUT_FOLD = 4, 2


def read_columns(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    df = open_table(spark, data_dir, table)
    require_columns(df, columns, table)
    return df.select(*columns)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_columns(spark, data_dir, "documents", "doc_id", "text")


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a table read from one small file, which would otherwise be processed on a single core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if df.rdd.getNumPartitions() <= num_cores and len(df.inputFiles()) == 1
        else df
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def read_quality_model(
    spark: SparkSession,
    data_dir: str,
    max_rows: int = quality_classifier.MAX_TRAINING_ROWS,
) -> AdditiveModel:
    """Train the quality model on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_columns(spark, data_dir, "labels", "doc_id", "quality").filter(
        ~_is_holdout()
    )
    docs = repartition_across_cores(read_documents(spark, data_dir))
    return quality_classifier.train_quality_model(docs, labels, max_rows=max_rows)


def chat_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format and tokenise every conversation, with a loss mask over the assistant's texts."""
    turns = read_columns(
        spark, data_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    return format_chats(turns, ChatFormat.load(folder=tokenizer_dir))


def length_bucket_batches(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    max_length: int = packing.MAX_LENGTH,
    buckets: int = packing.BUCKETS,
    token_budget: int = packing.TOKEN_BUDGET,
) -> DataFrame:
    """Tokenise every document and batch the sequences by length to minimise padding."""
    docs = repartition_across_cores(read_documents(spark, data_dir))
    tokenizer = ByteBpe.load(folder=tokenizer_dir)
    return packing.pack_documents(
        docs,
        tokenizer,
        max_length=max_length,
        buckets=buckets,
        token_budget=token_budget,
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which document in the group is kept."""
    marked = mark_exact_duplicates(read_documents(spark, data_dir))
    return marked.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2(text_bytes("text"), 256).alias("text_sha256"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    docs = repartition_across_cores(read_documents(spark, data_dir))
    groups = find_near_duplicate_groups(
        docs, likeness=SimilarityConfig(shingle_words, percent)
    )
    return groups.withColumn("kept", expr("doc_id <=> component_id"))


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    allow: Sequence[str] = ALLOWED_URLS,
    block: Sequence[str] = BLOCKED_URLS,
    rules_table: str | None = None,
) -> DataFrame:
    """Classify each page's URL by the longest matching rule. Unmatched URLs are allowed.

    ``rules_table`` names a table in ``data_dir``, with ``rule`` and ``verdict`` columns, that replaces both lists.
    """
    pages = read_columns(spark, data_dir, "pages", "page_id", "url")
    if rules_table:
        return classify_urls_by_table(
            pages, read_columns(spark, data_dir, rules_table, "rule", "verdict")
        ).drop("url")
    return classify_urls(pages, allow, block).drop("url")


def shuffled_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each document a shard and slot using a deterministic shuffle, balancing shards by row count."""
    content = text_bytes("text")
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    sharded = assign_shards(doc_stats, shards, doc_stats.columns, seed)
    return sharded.selectExpr(
        *doc_stats.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "row_number",
    )


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word and repetition counts per document, marking those that compress like prose as kept."""
    rule_results = apply_quality_rules(
        repartition_across_cores(read_documents(spark, data_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    ratio_columns = "compression_ratio", "repetitive_share", "incompressible_share"
    return rule_results.select(
        "doc_id", *count_columns, "base_failed", "kept", "reason", *ratio_columns
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = quality_classifier.QUALITY_THRESHOLD,
    max_training_rows: int = quality_classifier.MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train the quality model on the non-holdout labels and score every document."""
    model = read_quality_model(spark, data_dir, max_training_rows)
    scored = quality_classifier.score_quality(
        repartition_across_cores(read_documents(spark, data_dir)),
        model,
        threshold=threshold,
    )
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    min_length: int = suffix_dedup.MIN_LENGTH,
    flag_words: int = suffix_dedup.MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Return the number of bytes in repeated passages and a digest of the remaining bytes for each document.

    Repeats of at least ``min_length`` bytes are removed. ``has_repeat`` also flags shorter ones of ``flag_words`` words.
    """
    docs = repartition_across_cores(read_documents(spark, data_dir))
    return suffix_dedup.mark_repeated_passages(
        docs, min_length=min_length, flag_words=flag_words
    ).select(
        "doc_id",
        length(text_bytes("text")).cast("long").alias("n_bytes"),
        expr(
            "aggregate(repeated_spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed"
        ),
        array_size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "has_repeat",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded bytes."""
    docs = repartition_across_cores(read_documents(spark, data_dir))
    tokenizer = ByteBpe.load(folder=tokenizer_dir)
    return encode_texts(docs, tokenizer, round_trip=True).selectExpr(
        "doc_id",
        f"length(token_ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
