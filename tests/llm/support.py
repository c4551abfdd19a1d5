"""Helpers for building small synthetic corpora, and pure-Python reference implementations of the operators."""

import random
import re

from basketcast.session import create_small_df
from tests.support import collect_dicts

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "\x00", "no break and 宽 😀"]


def documents(spark, texts, **columns):
    """Build a three-partition documents DataFrame with ids from 1. Pass each extra column as a list of strings."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            **{name: values[doc_id - 1] for name, values in columns.items()},
        }
        for doc_id, text in enumerate(texts, start=1)
    ]
    schema = ", ".join(
        ["doc_id long, text string", *(f"`{name}` string" for name in columns)]
    )
    return create_small_df(spark, rows, schema).repartition(3, "doc_id")


def collect_by_id(df, key="doc_id"):
    """Collect the rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = collect_dicts(df)
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(n_words, seed, syllables="ba ce di fo gu ha ke li mo nu"):
    """Generate a text of random words with two to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def find_connected_components(adjacency):
    """Map each node of an adjacency dict to the smallest node in its connected component."""
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return component_ids
