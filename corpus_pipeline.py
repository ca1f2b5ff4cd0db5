"""Turn raw documents into training batches: quality filtering, three deduplication stages, and packing.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns, whatever their names. Nulls in any column and duplicate rows are allowed, texts are never
truncated, and an empty input produces an empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gradewell.llm.byte_bpe import ByteBpe
from gradewell.llm.exact_dedup import drop_exact_duplicates
from gradewell.llm.jobs import repartition_across_cores, read_quality_model
from gradewell.llm.near_dedup import drop_near_duplicates
from gradewell.llm.packing import pack_documents
from gradewell.llm.quality_classifier import drop_low_quality
from gradewell.llm.suffix_dedup import MIN_PASSAGE_WORDS, remove_repeated_passages
from gradewell.sources.files import save_table
from gradewell.sources.tables import open_table
from gradewell.workspace import resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, which is trained on the labelled documents in ``sf_dir``.

    Null text is scored as empty, and duplicate rows get the same prediction. Without labels, all rows are kept.
    """
    return drop_low_quality(docs, read_quality_model(spark, sf_dir))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ``doc_id``; null and empty texts compare equal."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per near-duplicate cluster; texts without words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of over 50 words, or of 400 bytes, and recompute ``n_chars``.

    No rows are dropped, and null text stays null. Passages in duplicate rows count as repeats.
    """
    deduped_df = remove_repeated_passages(docs, min_words=MIN_PASSAGE_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and pack its sequences into batches; null or empty text yields only the end-of-text token."""
    return pack_documents(docs, ByteBpe.load())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("minhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, saving each result as ``<stage>.parquet``.

    Results are written to ``output_dir``, which defaults to a new folder under the cluster's shared folder.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    docs = repartition_across_cores(open_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output_folder}/{name}.parquet")
    return docs
