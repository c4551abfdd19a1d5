"""Corpus preprocessing pipeline: language filtering, deduplication, PII pseudonymization, source mixing and encoding.

Every stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. All but the last preserve the input schema,
including extra columns. Every stage handles texts of any length without truncation and accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    sha2,
    struct,
    substring_index,
    when,
)

from basketcast.llm.bpe import encode
from basketcast.llm.expressions import columns_except
from basketcast.llm.jaccard_join import drop_near_duplicates
from basketcast.llm.language_id import fit_language_model, filter_by_language_score
from basketcast.llm.mixing import cyclic_weights, mix_sources
from basketcast.llm.pii import ALL_KINDS, pseudonymize
from basketcast.llm.queries import (
    SOURCE_WEIGHTS,
    load_multilingual_ranks,
    get_pseudonym_key,
)
from basketcast.queries.data_folder import load
from basketcast.session import materialize, new_work_dir, temporary_tables


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labeled documents and filter by language score.

    Drops texts that are null, contain no letters or are not at least half in a single labeled language.
    Duplicate rows get the same score and are not deduplicated.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 over five-word shingles).

    Rows with a null id are dropped. Rows that share an id are deduplicated, keeping the one whose text sorts last.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and update ``n_chars`` if the column exists. No rows are dropped."""
    packed_df = docs.select(
        struct(*columns_except(docs.columns, ())).alias("row"), "text"
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(col("n_replaced") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
        updated_row = updated_row.withField("n_chars", n_chars)
    return (
        pseudonymize(packed_df, get_pseudonym_key(spark), ALL_KINDS)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, ordered so that every contiguous range matches the source weights.

    Rows with a null id or no words are dropped, and rows that share an id are deduplicated.
    """
    return mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and the SHA-256 of the decoded text for every row, including duplicates.

    A null text produces no tokens. ``mix_order`` records the row's position in the input files. Sorting by it restores
    the mix order and distinguishes repeated samples of a document.
    """
    row_position = struct(
        substring_index(input_file_name(), "/", -1).alias("file"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    keep_cols = ("doc_id", "lang", "source", "mix_order")
    encoded_df = encode(
        docs.withColumn("mix_order", row_position),
        load_multilingual_ranks(),
        keep_cols,
        round_trip=True,
    )
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("source_mix", mix_to_weights),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result as Parquet for the next stage.

    Intermediate results are deleted; only the final output is kept.
    """
    output_path = new_work_dir(spark, "corpus")
    with temporary_tables():
        docs = STAGES[0][1](spark, load(spark, sf_dir, "documents"), sf_dir)
        for name, stage in STAGES[1:]:
            docs = stage(spark, materialize(docs, f"before-{name}"), sf_dir)
        docs.write.parquet(output_path)
    return spark.read.parquet(output_path)
