"""Error analysis jobs: evaluate logged scores and look up individual samples in a table of any size."""

from pyspark.sql import DataFrame, SparkSession

from basketcast.columns import TOP_PRODUCTS, with_split_key
from basketcast.operators.joins import KeySet
from basketcast.operators.long_scores import evaluate_long_scores
from basketcast.operators.samples import SLOTS, to_fixed_shape, with_label
from basketcast.operators.vocabulary import Vocabulary
from basketcast.session import temporary_tables
from basketcast.sources.keyed import KeyedTable
from basketcast.sources.tables import VersionedTable, read_table


@temporary_tables()
def judge_scores(
    spark: SparkSession,
    scores_path: str,
    sequences_path: str,
    vocabulary_path: str,
    output: str,
    k: int = TOP_PRODUCTS,
) -> DataFrame:
    """Write each prediction's ranking and loss to ``judged``, given scores with one row per prediction and product."""
    labelled = with_label(
        read_table(spark, sequences_path),
        Vocabulary(read_table(spark, vocabulary_path)),
    )
    labels = labelled.select(*with_split_key(labelled, "sample_id", "label_no"))
    return VersionedTable(spark, f"{output}/judged").replace(
        evaluate_long_scores(read_table(spark, scores_path), labels, k)
    )


def index_sequences(spark: SparkSession, sequences_path: str, output: str) -> DataFrame:
    """Write sequences to ``indexed_sequences`` for fast lookups by ``customer_id`` or ``sample_id``."""
    sequences = read_table(spark, sequences_path)
    sort_cols = ["customer_id", *with_split_key(sequences, "seq_no")]
    filter_cols = {"sample_id"} & {*sequences.columns}
    return KeyedTable(
        spark, f"{output}/indexed_sequences", sort_cols, list(filter_cols)
    ).replace(sequences)


def fetch_samples(
    sequences: DataFrame,
    lookup_keys: DataFrame,
    vocabulary: Vocabulary,
    slots: int = SLOTS,
) -> DataFrame:
    """Return the fixed-shape samples that match a row of ``lookup_keys`` on all of its columns.

    The key is either ``sample_id``, or ``customer_id`` optionally combined with ``split`` and ``seq_no``. On indexed
    sequences, looking up a few keys reads only a few row groups.
    """
    return to_fixed_shape(KeySet(lookup_keys).matching(sequences), vocabulary, slots)
