"""Small test corpora and pure-Python reference implementations of the operators."""

import random
import re

import numpy as np
from hypothesis import HealthCheck, settings
from pyspark.sql import functions as F

from tillwise.sources.tables import create_small_df

thorough_settings = settings(
    max_examples=200,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Twice the same text",
    "Twice the same text",
    "12 34 -- !!",
    "İSTANBUL ΟΔΟΣ Straße e\u0301 한국어 日本語 🙂\u00a0x\u2003y\x1cz\x00w\u0085v",
    "it's <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> we'LL",
    "ab" * 20_000,
    " ".join(f"word{n % 9973}" for n in range(60_000)),
]


def documents(spark, texts):
    """Create a documents DataFrame from the texts, with doc_id starting at 0."""
    return create_small_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    names = (
        *names,
        "id",
        "key",
        "row",
        "node",
        "count",
        "host",
        "size",
        "wanted_key",
        "a.b",
    )
    return df.withColumns({name: F.lit("clash") for name in names})


def prose(seed, length=100, letters="abcdefghijklmnop"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(length)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


def reference_components(nodes, edges):
    components = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unmerged_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components
