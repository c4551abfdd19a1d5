"""Queries that run each corpus operator on a full table in a data directory. Each takes ``(spark, data_dir)``."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat_ws, crc32, length, sha2

from basketcast.llm.bpe import encode, read_ranks
from basketcast.llm.clustering import cluster_embeddings
from basketcast.llm.embedding_dedup import find_embedding_duplicates
from basketcast.llm.expressions import in_fold
from basketcast.llm.html_extraction import extract_main_text
from basketcast.llm.jaccard_join import jaccard_components
from basketcast.llm.language_id import fit_language_model
from basketcast.llm.lexical_search import rank_documents
from basketcast.llm.mixing import cyclic_weights, plan_mix
from basketcast.llm.packing import PackingConfig, pack_texts, explode_pieces
from basketcast.llm.pii import ALL_KINDS, pseudonymize
from basketcast.llm.quality_classifier import fit_quality_model
from basketcast.llm.quality_rules import apply_quality_rules
from basketcast.llm.tokenizer_file import read_tokenizer_ranks
from basketcast.llm.warc import read_records, write_warc
from basketcast.queries.data_folder import load
from basketcast.session import new_work_dir, repartition_for_parallelism

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (5, 2, 1)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
MIN_QUALITY_SCORE = 0.7

PSEUDONYM_KEY_OPTION = "spark.basketcast.pseudonymSecret"
TRIAL_KEY = "public key for trial runs"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or log a warning and fall back to the public trial key."""
    if key := spark.conf.get(PSEUDONYM_KEY_OPTION, None):
        return key
    log.warning(
        "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_OPTION
    )
    return TRIAL_KEY


def load_multilingual_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Load the multilingual byte-level vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def load_packing_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Load the sequence packing vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return read_tokenizer_ranks(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER_FILE)
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and report what was replaced."""
    return pseudonymize(
        load(spark, data_dir, "documents").select("doc_id", "text"),
        get_pseudonym_key(spark),
        ALL_KINDS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix, with the source's size and target."""
    mix = plan_mix(load(spark, data_dir, "documents"), cyclic_weights(*SOURCE_WEIGHTS))
    return mix.report().select(
        "doc_id", "size", "source_size", "target", "taken", "repeats", "source"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.95, its connected component, and whether to keep it."""
    return find_embedding_duplicates(load(spark, data_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    encoded = encode(
        _load_documents(spark, data_dir, "text"),
        load_multilingual_ranks(),
        round_trip=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules and return each document's metrics, removed line counts and ``kept`` flag."""
    return apply_quality_rules(
        load(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text", "clean_text")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained with a quarter of the labels held out."""
    held_out = in_fold(col("doc_id"), 2, 4)
    model = fit_quality_model(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels").filter(~held_out),
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    scored = model.score(_load_documents(spark, data_dir, "text"))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back through the index, and return each record's metadata."""
    output_dir = new_work_dir(spark, "warc")
    records = read_records(
        write_warc(load(spark, data_dir, "pages"), output_dir), output_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its length."""
    texts = extract_main_text(
        repartition_for_parallelism(
            load(spark, data_dir, "pages").select("page_id", "url", "html"), "page_id"
        )
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of 4-word shingles and its connected component at Jaccard similarity >= 0.85."""
    return jaccard_components(
        load(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans with a model trained with a fifth of the documents held out."""
    held_out = in_fold(col("doc_id"), 0, 5)
    model = fit_language_model(
        _load_documents(spark, data_dir, "text", "lang").filter(~held_out)
    )
    predictions = model.identify(_load_documents(spark, data_dir, "text"))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each benchmark item, to detect benchmark contamination."""
    return rank_documents(
        _load_documents(spark, data_dir, "text"),
        load(spark, data_dir, "benchmark"),
        k=10,
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    sequences = pack_texts(
        _load_documents(spark, data_dir, "text"),
        load_packing_ranks(),
        PackingConfig(length=1024, end_id=0),
    )
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=8, 10 iterations) and return each vector's cluster, distance, inertias and centroid digest."""
    clustering = cluster_embeddings(
        load(spark, data_dir, "embeddings"), n_clusters=8, rounds=10, seed=3
    )
    digest = sha2(concat_ws(",", col("centroid").cast("array<string>")), 256)
    clusters = clustering.clusters().select(
        "cluster", "cluster_inertia", "inertia", digest.alias("centroid_sha256")
    )
    joined = clustering.assignments().join(broadcast(clusters), "cluster")
    return joined.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _load_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_for_parallelism(
        load(spark, data_dir, "documents").select("doc_id", *columns), "doc_id"
    )
