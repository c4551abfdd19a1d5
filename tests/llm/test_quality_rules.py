"""Tests for line-level quality filters and document quality metrics."""

import collections
import random

from basketcast.llm.quality_rules import apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    split_words,
)


def reference_quality_metrics(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = collections.Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        " \n",
        "\r\n",
        "#",
        "😀",
        "\x0b",
        " ",
        "<>",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(3, 12)], k=rng.randrange(60)))
        for _ in range(300)
    ]
    at_repeat_threshold = (
        f"{generate_text(5, 1)} {generate_text(40, 2)} {generate_text(5, 1)}"
    )
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        at_repeat_threshold,
        at_repeat_threshold.replace(" ", "", 6),
        "a b\n" * 50_000,
        generate_text(60_000, 3) * 2,
    ]

    actual = collect_by_id(
        apply_quality_rules(documents(spark, texts)).drop("text", "clean_text")
    )

    for doc_id, text in enumerate(texts, start=1):
        assert reference_quality_metrics(text).items() <= actual[doc_id].items(), repr(
            text
        )[:200]
        assert not (actual[doc_id]["base_failed"] and actual[doc_id]["kept"])


def test_removes_failing_lines_and_rejects_heavily_filtered_documents(spark):
    good_lines = [
        f"{generate_text(40, 1)}.",
        "",
        f'"{generate_text(30, 2)}?" she',
        f"{generate_text(30, 3)} privacy policy.",
        "句子。",
    ]
    bad_lines = [
        "Home | News | About",
        "© 2020. ALL RIGHTS RESERVED.",
        "read more",
        "BUY!! NOW!! CHEAP!!",
        "a### b$$$ c.",
    ]
    texts = [
        "\n".join(bad_lines[:2] + good_lines + bad_lines[2:]),
        "\n".join([*bad_lines, "Just one line."]),
        "\n".join(good_lines),
    ]
    docs_df = documents(spark, texts, kept=["clash"] * 3, note=["a", None, "c"])

    rows = sorted(apply_quality_rules(docs_df.union(docs_df)).collect())

    assert rows[::2] == rows[1::2]
    mostly_good, mostly_bad, clean = rows[::2]
    assert (mostly_good.kept, mostly_good.clean_text, mostly_good.note) == (
        True,
        texts[2],
        "a",
    )
    assert [
        mostly_good[f"n_{rule}_lines"]
        for rule in ("navigation", "boilerplate", "punctuation")
    ] == [1, 1, 3]
    assert (mostly_bad.base_failed, mostly_bad.kept, mostly_bad.clean_text) == (
        False,
        False,
        "Just one line.",
    )
    assert (clean.kept, clean.lost_share, clean.clean_text) == (True, 0, texts[2])


def test_long_lines_are_removed_only_when_mostly_boilerplate(spark):
    # The notices are synthetic test data.
    notices = [
        "We use cookies to improve your visit and to show you offers that suit your interests. By browsing on, you "
        "agree to our Cookie Policy and to the storing of your choices. You can change your mind at any time.",
        "This work is licensed under the Example Licence, which lets you copy and change it in any medium and for any "
        "purpose as long as you name its authors, subject to the terms of use that come with every copy of it.",
        "All rights reserved. " * 20_000,
    ]
    body = f"{generate_text(60, 1)}."
    content_lines = [
        f"{body} Click here.",
        f"{generate_text(15, 2)}. They read the privacy policy twice. {generate_text(15, 3)}.",
    ]
    assert min(map(len, notices + content_lines)) > 200

    rows = sorted(
        apply_quality_rules(
            documents(spark, [f"{body}\n{line}" for line in notices + content_lines])
        ).collect()
    )

    assert [row.n_boilerplate_lines for row in rows] == [1, 1, 1, 0, 0]
    assert [row.clean_text for row in rows] == [body] * 3 + [
        f"{body}\n{line}" for line in content_lines
    ]
    assert [row.lost_share for row in rows] == [
        len(line) / len(body + line) for line in notices
    ] + [0, 0]


def test_boilerplate_rule_is_consistent_across_line_lengths_and_languages(spark):
    # The lines are synthetic test data.
    notices = [
        "Diese Seite verwendet Cookies.",
        "Tous droits réservés.",
        "版权所有。",
        "© 2021 Công ty Ví dụ.",
    ]
    notices += ["Released under the MIT License."]
    content_lines = [
        f"{generate_text(n_words, 1)}. Click here." for n_words in range(3, 40)
    ]
    content_lines += [
        "We all share this planet.",
        "They abuse cookies.",
        "The terms of useful trade.",
    ]
    assert min(map(len, content_lines[:-3])) < 200 < max(map(len, content_lines))

    rows = sorted(
        apply_quality_rules(documents(spark, notices + content_lines)).collect()
    )

    assert [row.n_boilerplate_lines for row in rows] == [1] * len(notices) + [0] * len(
        content_lines
    )
