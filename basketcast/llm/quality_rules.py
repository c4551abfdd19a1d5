"""Line-level quality filters for documents, implemented with built-in Spark functions only."""

import dataclasses
import itertools
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from basketcast.llm.expressions import (
    WORD_PATTERN,
    let,
    total,
    with_struct_fields,
    word_count,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5

# Sentence terminators in Latin, Arabic, Indic and East Asian scripts, with optional closing quotes or brackets.
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]{0,3}(?!\S)|[。！？]|[:;]\s*+\z"""
SENTENCE_PATTERN = rf"(?s)\S.*?(?:{SENTENCE_END_PATTERN}|\z)"
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = "[|¦·•›>]"
# Phrases from legal notices, consent banners and calls to action, grouped by language.
BOILERPLATE_PHRASES = (
    *(
        "accept cookies",
        "all rights reserved",
        "click here",
        "cookie policy",
        "enable javascript",
        "follow us on",
    ),
    *(
        "licensed under",
        "lorem ipsum",
        "privacy policy",
        "share this article",
        "share this page",
        "share this post",
    ),
    *(
        "sign up for",
        "skip to content",
        "subscribe to our",
        "terms of service",
        "terms of use",
        "use cookies",
    ),
    "uses cookies",
    *(
        "alle rechte vorbehalten",
        "datenschutzerklärung",
        "hier klicken",
        "verwenden cookies",
        "verwendet cookies",
    ),
    *(
        "cliquez ici",
        "politique de confidentialité",
        "tous droits réservés",
        "utilisons des cookies",
    ),
    *(
        "haga clic aquí",
        "política de privacidad",
        "todos los derechos reservados",
        "utilizamos cookies",
    ),
    *("clique aqui", "política de privacidade", "todos os direitos reservados"),
    *("clicca qui", "informativa sulla privacy", "tutti i diritti riservati"),
    *("все права защищены", "политика конфиденциальности", "файлы cookie"),
    *("版权所有", "隐私政策"),
)
# Lowercase, language-independent legal notice patterns: a copyright sign with a year, and common license names.
LEGAL_NOTICE_PATTERNS = (
    r"(?:©|\(c\)|copyright) ?(?:19|20)[0-9]{2}",
    r"cc[ -]by(?:-(?:nc|nd|sa))+",
    r"(?:apache|bsd|mit|public) licen[cs]e",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclasses.dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    # Navigation: a line with at least two separators and, on average, at most this many words per entry.
    max_menu_entry_words: int = 4
    # Boilerplate: a line of any length in which notices make up at least ``min_boilerplate_share``. A sentence is a
    # notice if ``boilerplate_phrases`` and ``LEGAL_NOTICE_PATTERNS`` cover at least ``min_phrase_share`` of it.
    # Phrases must be lowercase and are matched case-insensitively as whole words.
    min_boilerplate_share: float = 0.5
    min_phrase_share: float = 0.1
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # Punctuation: a line with too little text in complete sentences, or too many symbols and doubled ! or ?.
    min_finished_share: float = 0.5
    max_symbol_share: float = 0.1
    # Documents are rejected for too few words, too many words in repeated n-grams, or too much removed text.
    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove the lines of ``text`` that fail a rule, and flag documents that lose too much text as rejected.

    Runs in a single scan with no shuffle and adds these columns:

    * Metrics of the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line) and ``n_repeat_words`` (words in 5-grams that occur more than once).
    * ``base_failed``: the text is too short or too repetitive, regardless of the line rules.
    * ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines``: removed lines, each counted under
      the first of these rules that it fails.
    * ``clean_text``, the remaining lines, and ``lost_share``, the fraction of characters removed from non-blank lines.
    * ``kept``: the base rules pass and ``lost_share`` is within the threshold.

    A null text is treated as empty and rejected. Blank lines are preserved. Each input row yields one output row and
    keeps its other columns, unless their names collide with the added ones. Empty input yields no rows.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    lines = transform(split(text, "\n"), lambda line: _evaluate_line(line, rules))
    word_metrics = let(regexp_extract_all(text, lit(WORD_PATTERN), 0), _word_metrics)
    metrics = struct(lines.alias("lines"), word_metrics.alias("words"))
    return with_struct_fields(
        docs,
        let(metrics, lambda doc: _evaluate_document(doc["lines"], doc["words"], rules)),
    )


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    """Return a line's ``text``, ``length``, ``n_symbols`` and ``outcome`` (blank, passed, or the first failed rule)."""

    def add_outcome(line_stats: Column) -> Column:
        outcome = (
            when(~line.rlike(WORD_PATTERN), "blank")
            .when(_is_navigation(line, rules), "navigation")
            .when(_is_boilerplate(line_stats, rules), "boilerplate")
            .when(_is_badly_punctuated(line_stats, rules), "punctuation")
        )
        return line_stats.withField("outcome", outcome.otherwise("passed"))

    n_symbols = regexp_count(line, lit(SYMBOL_PATTERN))
    return let(
        struct(
            line.alias("text"),
            length(line).alias("length"),
            n_symbols.alias("n_symbols"),
        ),
        add_outcome,
    )


def _is_navigation(line: Column, rules: QualityRules) -> Column:
    def has_short_entries(n_separators: Column) -> Column:
        return word_count(line) - n_separators <= rules.max_menu_entry_words * (
            n_separators + 1
        )

    return let(
        regexp_count(line, lit(MENU_SEPARATOR_PATTERN)),
        lambda count: (count >= 2) & has_short_entries(count),
    )


def _is_boilerplate(line: Column, rules: QualityRules) -> Column:
    pattern = _phrase_pattern(rules.boilerplate_phrases)

    def is_notice(sentence: Column) -> Column:
        return length(regexp_replace(sentence, pattern, "")) <= (
            1 - rules.min_phrase_share
        ) * length(sentence)

    def are_mostly_notices(sentences: Column) -> Column:
        notice_length = length(concat_ws("", F.filter(sentences, is_notice)))
        return notice_length >= rules.min_boilerplate_share * length(
            concat_ws("", sentences)
        )

    def matches_boilerplate(lower: Column) -> Column:
        return lower.rlike(pattern) & let(
            regexp_extract_all(lower, lit(SENTENCE_PATTERN), 0), are_mostly_notices
        )

    return let(F.lower(line["text"]), matches_boilerplate)


def _phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build the boilerplate regex, grouping phrases by first letter so that most positions fail in a few comparisons."""
    groups = itertools.groupby(sorted(phrases), lambda phrase: phrase[0])
    branches = [
        f"{re.escape(first)}(?:{'|'.join(re.escape(phrase[1:]) for phrase in group)})"
        for first, group in groups
    ]
    return f"(?<![a-z])(?:{'|'.join([*branches, *LEGAL_NOTICE_PATTERNS])})(?![a-z])"


def _is_badly_punctuated(line: Column, rules: QualityRules) -> Column:
    complete_length = length(
        regexp_extract(line["text"], f"(?s)^.*(?:{SENTENCE_END_PATTERN})", 0)
    )
    noise = line["n_symbols"] + 2 * regexp_count(line["text"], lit("[!?][!?]"))
    return (complete_length < rules.min_finished_share * line["length"]) | (
        noise > rules.max_symbol_share * line["length"]
    )


def _word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        let(_window_hashes(words, REPEAT_WINDOW), _count_words_in_repeats)
        .cast("long")
        .alias("n_repeat_words"),
    )


def _window_hashes(words: Column, width: int) -> Column:
    """Compute a 64-bit hash of the window starting at each word, by recursive doubling. Trailing windows are shorter."""

    def combine_hashes(heads: Column, tails: Column, head_width: int) -> Column:
        shifted_tails = F.slice(tails, head_width + 1, size(tails))
        return zip_with(heads, shifted_tails, lambda head, tail: xxhash64(head, tail))

    if width == 1:
        return words
    if width % 2:
        return combine_hashes(_window_hashes(words, width - 1), words, width - 1)
    return let(
        _window_hashes(words, width // 2),
        lambda halves: combine_hashes(halves, halves, width // 2),
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated windows in O(n log n). Most texts have no repeats and take a fast path."""

    def find_duplicates(sorted_windows: Column) -> Column:
        return F.filter(
            sorted_windows, lambda window, i: window == get(sorted_windows, i + 1)
        )

    def make_state(n_unique: Column, remaining: Column, n_covered: Column) -> Column:
        return struct(
            n_unique.alias("n_singles"),
            remaining.alias("reach"),
            n_covered.alias("covered"),
        )

    def count_covered(unique_windows: Column) -> Column:
        """Do a two-pointer scan over all windows and those that occur only once, which are in the same order."""

        def step(acc: Column, window: Column) -> Column:
            if_unique = make_state(
                acc["n_singles"] + 1,
                acc["reach"] - 1,
                acc["covered"] + (acc["reach"] > 0).cast("int"),
            )
            if_repeated = make_state(
                acc["n_singles"], lit(REPEAT_WINDOW - 1), acc["covered"] + 1
            )
            return when(
                window == get(unique_windows, acc["n_singles"]), if_unique
            ).otherwise(if_repeated)

        return aggregate(windows, make_state(lit(0), lit(0), lit(0)), step)["covered"]

    unique_windows = array_except(windows, let(sort_array(windows), find_duplicates))
    return when(
        size(array_distinct(windows)) < size(windows),
        let(unique_windows, count_covered),
    ).otherwise(0)


def _evaluate_document(lines: Column, words: Column, rules: QualityRules) -> Column:
    def filter_lines(*outcomes: str) -> Column:
        return F.filter(lines, lambda line: line["outcome"].isin(*outcomes))

    non_blank = filter_lines("passed", *LINE_RULES)
    n_words = words["n_words"]
    n_repeat_words = words["n_repeat_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    lost_share = total(filter_lines(*LINE_RULES)["length"]) / greatest(
        total(non_blank["length"]), lit(1)
    )
    return struct(
        n_words.alias("n_words"),
        words["word_chars"].alias("word_chars"),
        total(lines["n_symbols"]).alias("n_symbols"),
        (size(non_blank) - size(array_distinct(non_blank["text"])))
        .cast("long")
        .alias("n_dup_lines"),
        n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
        *(
            size(filter_lines(rule)).cast("long").alias(f"n_{rule}_lines")
            for rule in LINE_RULES
        ),
        lost_share.alias("lost_share"),
        concat_ws("\n", filter_lines("passed", "blank")["text"]).alias("clean_text"),
    )
