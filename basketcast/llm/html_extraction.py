"""Main-text extraction using wrappers (page templates) inferred from all pages of each host."""

import itertools
import operator
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_extract,
    sequence,
    size,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketcast.llm.batches import Batches, split_batches, map_column, sanitize_utf8
from basketcast.llm.html_tokens import parse_page
from basketcast.llm.main_text import (
    TEMPLATE_SHARE,
    BlockFrequencies,
    content_digest,
    select_main_text,
    block_checksums,
)
from basketcast.llm.wrappers import Term, layout_key
from basketcast.operators.joins import salted_lookup
from basketcast.operators.windows import with_row_position
from basketcast.session import materialize

OUTLINES = "host string, digest binary, layout binary, page_terms long, wrapper binary, checksums array<long>"
WRAPPERS = "host string, part long, n_pages long, page_terms long, wrapper binary"

# A host is split into parts once its wrapper exceeds the size of its largest page by this many terms.
MAX_TERMS = 2_000
# Pages per part. Inference also uses a margin of pages on each side, so boundaries do not isolate similar pages.
PART_PAGES = 64
PART_MARGIN = 16
# Approximate per-task cache capacity in terms, and the number of alignments between wrapper size checks.
CACHED_TERMS = 256 * MAX_TERMS
MEASURE_EVERY = 64
# Salt buckets for the first merge of a host's partial wrappers. A retried task writes to the same bucket.
MERGE_SALTS = 16
# Broadcast wrappers up to this total size to avoid shuffling the pages. Above it, use a salted join.
MAX_BROADCAST_BYTES = 16 << 20

# Sentinel for an oversized wrapper, whose host must be split into parts.
_OUTGROWN = b""


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return ``host``, ``part``, ``n_pages`` and a serialized ``wrapper`` for hosts with at least two distinct pages.

    All pages are used, but are deduplicated first because duplicates are not evidence of a template. Each task aligns
    its own pages, then the partial wrappers are merged in two stages so that no task receives all of a large host.

    Most hosts have only part 0. A host whose pages vary too much for one wrapper is split by layout, and each
    additional part lists the content ``digests`` of its pages. No term is ever dropped. All parts share the same
    ``host_pages`` and ``wordings``, so template text detection does not depend on the split.
    """
    outlines = materialize(
        _deduplicate_pages(_with_hosts(pages).where("host != ''")), "outlines"
    )
    common_blocks = _count_common_blocks(outlines)
    outlines = outlines.drop("checksums")
    wrappers = _merge_wrappers(outlines.withColumn("part", lit(0)), "digest")
    for partition_keys in (["host", spark_partition_id() % MERGE_SALTS], ["host"]):
        wrappers = _merge_wrappers(wrappers.repartition(*partition_keys), "wrapper")
    wrappers = wrappers.drop("page_terms").withColumn(
        "digests", lit(None).cast("array<binary>")
    )
    wrappers = materialize(wrappers.where("n_pages > 1"), "wrappers")

    split_hosts = wrappers.where(col("wrapper") == _OUTGROWN).select("host")
    if not split_hosts.isEmpty():
        parts = _wrappers_by_layout(
            outlines.join(
                materialize(split_hosts, "divided-hosts"), "host", "left_semi"
            )
        )
        wrappers = wrappers.where(col("wrapper") != _OUTGROWN).unionByName(parts)
    return materialize(
        salted_lookup(wrappers, common_blocks, "host", "part"), "worded-wrappers"
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Extract the article from each page's full ``html`` and return ``page_id``, ``url`` and ``text``.

    Each page is matched against its part's wrapper, by default from ``infer_wrappers(pages)``. Template text,
    links and record lists outside the article, and elements marked as menus, headers, footers, sidebars, notices,
    adverts, forms or comments are removed, as are scripts, styles and markup. Within the article, tables are kept
    intact, as are sections of page-specific prose whose names only partly match boilerplate keywords. Character
    references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.

    A page without a wrapper, such as one with a null URL or the only page of its host, is used as its own wrapper.
    Null or textless HTML yields an empty string, and malformed markup is parsed on a best-effort basis. Each input
    row produces one output row, other columns are ignored, and empty input returns no rows.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    n_bytes = (
        length("host") + length("wrapper") + 16 * coalesce(size("wordings"), lit(0))
    )
    total_bytes, max_part = wrappers.agg(F.sum(n_bytes), F.max("part")).first()
    pages = (
        _with_parts(_with_hosts(pages), wrappers)
        if max_part
        else _with_hosts(pages).withColumn("part", lit(0))
    )
    pages = pages.withColumn("key", _key("part"))
    wrappers = wrappers.select(
        _key("part").alias("key"), "wrapper", "host_pages", "wordings"
    )
    if (total_bytes or 0) <= MAX_BROADCAST_BYTES:
        joined = pages.join(broadcast(wrappers), "key", "left")
    else:
        joined = salted_lookup(pages, wrappers, "key", "page_id")

    def extract_partition(batches: Batches) -> Batches:
        unpack = _cached_unpack()

        def extract_text(
            markup: str,
            packed: bytes | None,
            n_pages: int | None,
            block_counts: list | None,
        ) -> str:
            return select_main_text(
                parse_page(markup),
                packed and unpack(packed),
                BlockFrequencies(n_pages or 1, dict(block_counts or ())),
            )

        for chunk in split_batches(batches, "html"):
            columns = (
                chunk[name].to_pylist()
                for name in ("html", "wrapper", "host_pages", "wordings")
            )
            texts = list(map(extract_text, *columns))
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    return joined.mapInArrow(extract_partition, "page_id long, url string, text string")


def _with_hosts(pages: DataFrame) -> DataFrame:
    url = col("url").cast("string")
    host = lower(
        regexp_extract(
            url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )
    return pages.select(
        col("page_id").cast("long"), url, host.alias("host"), sanitize_utf8("html")
    )


def _key(suffix: Column | str) -> Column:
    return concat_ws("/", "host", suffix)


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return one single-page ``wrapper`` per ``host`` and content ``digest``, with text replaced by checksums."""

    def build_outline(markup: str) -> dict:
        page = parse_page(markup)
        term = Term.of(page)
        keys = {"digest": content_digest(page), "layout": layout_key(page)}
        return keys | {
            "page_terms": term.size(),
            "wrapper": term.pack(),
            "checksums": block_checksums(page),
        }

    schema = to_arrow_schema(StructType.fromDDL(OUTLINES))

    def build_outlines(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "html"):
            rows = [build_outline(markup) for markup in chunk["html"].to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema).set_column(
                0, "host", chunk["host"]
            )

    outlines = pages.select("host", "html").mapInArrow(build_outlines, OUTLINES)
    page = struct("wrapper", "layout", "page_terms", "checksums")
    deduplicated = outlines.groupBy("host", "digest").agg(F.min(page).alias("page"))
    return deduplicated.select("host", "digest", "page.*", lit(1).alias("n_pages"))


def _count_common_blocks(outlines: DataFrame) -> DataFrame:
    """Return each host's page count (``host_pages``) and a map from block checksum to page count (``wordings``).

    Only blocks found on most of the host's pages are included, which bounds the map at two pages' worth of blocks.
    """
    page_counts = outlines.groupBy("host").agg(count("*").alias("host_pages"))
    block_counts = (
        outlines.select("host", explode("checksums").alias("checksum"))
        .groupBy("host", "checksum")
        .count()
    )
    recurring = salted_lookup(
        materialize(block_counts.where("count > 1"), "recurring-wordings"),
        page_counts,
        "host",
        "checksum",
    )
    common = recurring.where(col("count") > TEMPLATE_SHARE * col("host_pages"))
    counts_by_checksum = map_from_entries(collect_list(struct("checksum", "count")))
    return common.groupBy("host", "host_pages").agg(
        counts_by_checksum.alias("wordings")
    )


def _wrappers_by_layout(outlines: DataFrame) -> DataFrame:
    """Infer one wrapper per ``PART_PAGES`` distinct pages of a host, with pages sorted by layout."""
    outlines = materialize(outlines, "divided-outlines")
    numbered = with_row_position(outlines, ["host"], ["layout", "digest"], "position")

    def part_at(offset: int) -> Column:
        return floor(greatest(col("position") + offset, lit(0)) / PART_PAGES)

    part_digests = numbered.groupBy("host", part_at(0).alias("part")).agg(
        collect_list("digest").alias("digests")
    )
    training_pages = numbered.withColumn(
        "part", explode(sequence(part_at(-PART_MARGIN), part_at(PART_MARGIN)))
    )
    wrappers = _merge_wrappers(
        training_pages.repartition("host", "part"), "position", may_outgrow=False
    ).drop("page_terms")
    return materialize(
        wrappers.join(part_digests, ["host", "part"]), "wrappers-by-layout"
    )


def _with_parts(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Add the ``part`` that lists each page's digest, defaulting to 0. Only pages of split hosts are looked up."""

    def compute_digests(markups: pa.Array) -> dict[str, pa.Array]:
        return {
            "digest": pa.array(
                [content_digest(parse_page(markup)) for markup in markups.to_pylist()]
            )
        }

    extra_parts = wrappers.where("part > 0")
    split_hosts = materialize(extra_parts.select("host").distinct(), "divided-hosts")
    part_lookup = extra_parts.withColumn("digest", explode("digests")).select(
        _key(F.hex("digest")).alias("key"), "part"
    )
    split_pages = pages.join(split_hosts, "host", "left_semi")
    split_pages = map_column(
        split_pages,
        col("html"),
        lambda: compute_digests,
        "digest binary",
        pages.columns,
    )
    split_pages = salted_lookup(
        split_pages.withColumn("key", _key(F.hex("digest"))),
        part_lookup,
        "key",
        "page_id",
    )
    unsplit_pages = pages.join(split_hosts, "host", "left_anti").withColumn(
        "part", lit(0)
    )
    return split_pages.select(
        *pages.columns, coalesce("part", lit(0)).alias("part")
    ).unionByName(unsplit_pages)


def _merge_wrappers(
    wrappers: DataFrame, order: str, may_outgrow: bool = True
) -> DataFrame:
    """Merge wrappers by host and part within each partition, building one merged wrapper in memory at a time."""

    def merge_partition(batches: Batches) -> Batches:
        rows = (
            row
            for chunk in split_batches(batches, "wrapper")
            for row in chunk.to_pylist()
        )
        groups = itertools.groupby(rows, operator.itemgetter("host", "part"))
        merged = (
            {"host": host, "part": part, **_merged(group, may_outgrow)}
            for (host, part), group in groups
        )
        return (
            pa.RecordBatch.from_pylist(list(batch))
            for batch in itertools.batched(merged, 256)
        )

    return wrappers.sortWithinPartitions("host", "part", order).mapInArrow(
        merge_partition, WRAPPERS
    )


def _merged(rows: Iterable[dict], may_outgrow: bool) -> dict:
    """Merge the rows into one wrapper, replacing it with the ``_OUTGROWN`` sentinel if it exceeds the size limit."""
    wrapper, n_pages, page_terms, oversized = None, 0, 0, False

    def is_too_large() -> bool:
        return may_outgrow and wrapper.size() > page_terms + MAX_TERMS

    for row in rows:
        n_pages, page_terms = n_pages + row["n_pages"], max(
            page_terms, row["page_terms"]
        )
        if oversized or row["wrapper"] == _OUTGROWN:
            oversized = True
        elif wrapper is None:
            wrapper = Term.unpack(row["wrapper"])
        else:
            wrapper.absorb(Term.unpack(row["wrapper"]))
            oversized = (
                row["n_pages"] > 1 or n_pages % MEASURE_EVERY == 0
            ) and is_too_large()
    packed = _OUTGROWN if oversized or is_too_large() else wrapper.pack()
    return {"n_pages": n_pages, "page_terms": page_terms, "wrapper": packed}


def _cached_unpack() -> Callable[[bytes], Term]:
    """Return ``Term.unpack`` with a FIFO cache, bounded by term count because wrappers vary widely in size."""
    cache: dict[bytes, Term] = {}
    n_terms = 0

    def unpack(packed: bytes) -> Term:
        nonlocal n_terms
        if packed not in cache:
            while n_terms > CACHED_TERMS:
                n_terms -= cache.pop(next(iter(cache))).size()
            cache[packed] = Term.unpack(packed)
            n_terms += cache[packed].size()
        return cache[packed]

    return unpack
