"""Format-preserving pseudonymization of PII, using only built-in Spark functions."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from basketcast.llm.expressions import let, with_struct_fields
from basketcast.llm.feistel import Feistel
from basketcast.llm.pii_formats import FORMATS, PiiFormat, may_contain_pii

ALL_KINDS = tuple(fmt.name for fmt in FORMATS)
KINDS = tuple(kind for kind in ALL_KINDS if not kind.endswith("_like"))


def pseudonymize(
    docs: DataFrame, key: str, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Replace the PII in ``text``, and add ``n_replaced`` and ``replaced_kinds`` (in order of appearance).

    Card numbers that pass the Luhn check, bank accounts that pass the mod-97 check, social security numbers, IP
    addresses, phone numbers and valid dates from 1900 to 2099 are replaced with other valid values in the same format,
    as are the local parts of email addresses and labeled or prefixed secrets. Each kind is permuted by a Feistel
    network keyed with ``key``: equal values get the same pseudonym in all documents, regardless of separators, and
    distinct values get distinct pseudonyms. This requires one scan and no shuffle.

    ``ALL_KINDS`` adds ``card_like``: sixteen digits, contiguous or hyphenated, that are not a valid card number. A
    mistyped card number still leaks most of the real one, but order numbers of that length are replaced too. It also
    adds ``phone_like``: numbers in North American format that have an invalid area code or exchange.

    Anyone who knows the key, or can read the query plan, can reverse the pseudonymization.

    Invalid values and all other text are unchanged, a null text stays null, and texts of any length are scanned in
    full. Each input row produces one output row. Other columns are preserved unless their names collide with the
    output columns. Empty input produces no rows.
    """
    return with_struct_fields(
        docs, _pseudonymize_text(col("text").cast("string"), Feistel(key), kinds)
    )


def restore(docs: DataFrame, key: str, kinds: Collection[str] = KINDS) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key.

    Values round-trip exactly, with two exceptions: an abbreviated month whose pseudonym is May is restored to its full
    name, and a card number in groups of four can be misparsed if it is adjacent to a fifth group that is not a year.
    """
    return with_struct_fields(
        docs,
        _pseudonymize_text(
            col("text").cast("string"), Feistel(key, inverse=True), kinds
        ),
    )


def _pseudonymize_text(text: Column, cipher: Feistel, kinds: Collection[str]) -> Column:
    if not cipher.key:
        raise ValueError("the key must not be empty")
    if not kinds or set(kinds) - set(ALL_KINDS):
        raise ValueError(f"kinds must be some of {', '.join(ALL_KINDS)}")
    formats = [fmt for fmt in FORMATS if fmt.name in kinds]
    pattern = f"(?<![A-Za-z0-9])(?:{'|'.join(fmt.pattern for fmt in formats)})"

    def apply_replacements(replacements: Column) -> Column:
        segments = zip_with(
            split(text, pattern),
            replacements["text"],
            lambda gap, match: concat_ws("", gap, match),
        )
        replaced_kinds = F.filter(replacements["kind"], lambda kind: kind.isNotNull())
        return struct(
            when(size(replaced_kinds) > 0, array_join(segments, ""))
            .otherwise(text)
            .alias("text"),
            size(replaced_kinds).cast("long").alias("n_replaced"),
            replaced_kinds.alias("replaced_kinds"),
        )

    candidates = when(
        may_contain_pii(text), regexp_extract_all(text, lit(pattern), 0)
    ).otherwise(array())
    return let(
        transform(candidates, lambda value: _build_replacement(value, formats, cipher)),
        apply_replacements,
    )


def _build_replacement(
    value: Column, formats: list[PiiFormat], cipher: Feistel
) -> Column:
    """Return a struct with a candidate's replacement ``text`` and its ``kind``, which is null for an invalid candidate."""

    def to_struct(text: Column, kind: str | None) -> Column:
        return when(
            text.isNotNull(),
            struct(text.alias("text"), lit(kind).cast("string").alias("kind")),
        )

    def try_format(fmt: PiiFormat) -> Column:
        replacement = let(
            fmt.pseudonym(value, cipher),
            lambda pseudonym: to_struct(pseudonym, fmt.name),
        )
        return when(value.rlike(f"^(?:{fmt.pattern})$"), replacement)

    return coalesce(*map(try_format, formats), to_struct(value, None))
