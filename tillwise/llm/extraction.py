"""Extract the main text of web pages as the token span with the highest total score.

Based on Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation" (WWW 2009). Labelled pages are used to estimate the probability that each kind of
token belongs to the article. A word's score is that probability (positive), and a tag's score is
the log probability (negative).
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.markup import (
    CONTAINER_TAGS,
    INLINE_TAGS,
    BOILERPLATE_PLACEHOLDER,
    TEXT_BLOCK_TAGS,
    Page,
    Token,
    parse_page,
)
from tillwise.llm.tasks import Rows, map_rows, to_utf8, with_computed
from tillwise.session import get_shuffle_partitions

# A token's zone is relative to the page's landmark, or to the page's core if it has no landmark.
WITHIN, OUTSIDE, IN_CORE, BEYOND_CORE = ZONES = (
    "within",
    "outside",
    "in core",
    "beyond core",
)

Weights = Mapping[tuple[str, str], float]

# Prior probability that a token belongs to the article, by token kind.
_PRIORS = {
    **{name: 0.9 for name in TEXT_BLOCK_TAGS},
    "div": 0.6,
    "a": 0.05,
    **{f"<{name}>": 0.95 for name in INLINE_TAGS},
    **{f"<{name}>": 0.75 for name in TEXT_BLOCK_TAGS},
    **{f"<{name}>": 0.03 for name in CONTAINER_TAGS},
    "<a>": 0.6,
    BOILERPLATE_PLACEHOLDER: 0.02,
}
# The prior's pseudocount in tokens, and its interpolation weight on pages without a landmark,
# whose structure may differ from every labelled page.
_ASSUMED_TOKENS, _ASSUMED_SHARE = 20, 0.25

_COUNTS_SCHEMA = "zone string, kind string, inside boolean, n long"


def _is_tag(kind: str) -> bool:
    return kind.startswith("<")


def _get_prior(zone: str, kind: str) -> float:
    base_prior = _PRIORS[kind]
    return {
        WITHIN: 0.99,
        OUTSIDE: 0.01,
        IN_CORE: base_prior,
        BEYOND_CORE: base_prior / 10,
    }[zone]


def _assign_zones(page: Page) -> list[str]:
    if page.landmark is None:
        return [
            IN_CORE if i in page.core else BEYOND_CORE for i in range(len(page.tokens))
        ]
    return [WITHIN if i in page.landmark else OUTSIDE for i in range(len(page.tokens))]


def _iter_text_blocks(tokens: list[Token]) -> Iterator[tuple[range, str]]:
    """Yield the token span and whitespace-normalized text of each block that contains words."""
    start = 0
    for end in [
        *(i for i, token in enumerate(tokens) if token.ends_block),
        len(tokens),
    ]:
        if end > start and (
            words := "".join(token.text for token in tokens[start:end]).split()
        ):
            yield range(start, end), " ".join(words)
        start = end + 1


def _find_labelled_region(page: Page, main_text: str | None) -> range | None:
    """Return the span covering the blocks that match a label line, or the landmark's if unlabelled."""
    if main_text is None:
        matches = [
            span
            for span, _ in _iter_text_blocks(page.tokens)
            if span.start in (page.landmark or ())
        ]
    else:
        lines = {" ".join(line.split()) for line in main_text.split("\n")}
        matches = [
            span for span, text in _iter_text_blocks(page.tokens) if text in lines
        ]
    return range(matches[0].start - 1, matches[-1].stop + 1) if matches else None


def _count_tokens(rows: Rows) -> Rows:
    counts = Counter()
    for html, main_text in rows:
        page = parse_page(html.decode(errors="replace"))
        if region := _find_labelled_region(page, main_text):
            for variant in (
                [page, page._replace(landmark=None)] if page.landmark else [page]
            ):
                for i, (zone, token) in enumerate(
                    zip(_assign_zones(variant), page.tokens)
                ):
                    counts[zone, token.kind, i in region] += token.words or _is_tag(
                        token.kind
                    )
    return ((*feature, n) for feature, n in counts.items())


def learn_weights(
    pages: DataFrame,
    html: str = "html",
    label: str | None = None,
    sample_pages: int = 10_000,
) -> Weights:
    """Learn a weight for each zone and token kind from up to roughly ``sample_pages`` pages.

    ``label`` names a column of ground-truth main text, one block per line, or null if unknown. If
    omitted, labels are derived from each page's ``article`` or ``main`` landmark. Each page is
    counted again with its landmark masked, to train the weights for pages that have none. Pages are
    sampled by content hash and deduplicated. If no page is labelled, the weights fall back to the
    priors.
    """
    training_pages = pages.dropna(subset=label) if label else pages
    rows = training_pages.select(
        to_utf8(html), label or F.lit(None).cast("string")
    ).toDF("html", "main_text")
    hash_bucket = F.pmod(F.xxhash64("html"), F.lit(max(rows.count(), 1)))
    sample = rows.filter(hash_bucket < sample_pages).repartition(
        get_shuffle_partitions(pages.sparkSession), "html"
    )
    partial_counts = map_rows(sample.distinct(), _count_tokens, _COUNTS_SCHEMA)
    # Safe to collect: zones and kinds are fixed, so this is under a thousand rows.
    totals = partial_counts.groupBy("zone", "kind", "inside").sum("n").collect()
    counts = Counter({(zone, kind, inside): n for zone, kind, inside, n in totals})

    def compute_weight(zone: str, kind: str) -> float:
        prior = _get_prior(zone, kind)
        num_inside = counts[zone, kind, True]
        num_outside = counts[zone, kind, False]
        prob = (num_inside + prior * _ASSUMED_TOKENS) / (
            num_inside + num_outside + _ASSUMED_TOKENS
        )
        if zone in (IN_CORE, BEYOND_CORE):
            prob += _ASSUMED_SHARE * (prior - prob)
        return math.log(prob) if _is_tag(kind) else prob

    return {
        (zone, kind): compute_weight(zone, kind) for zone in ZONES for kind in _PRIORS
    }


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the first maximum-sum span (Kadane's algorithm); empty if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            start, running_sum = end, 0.0
        elif running_sum > best_sum:
            best_span = range(start, end)
            best_sum = running_sum
    return best_span


def _extract_page_text(weights: Weights, html: bytes) -> tuple[str]:
    page = parse_page(html.decode(errors="replace"))
    best_span = find_max_subarray(
        weights[zone, token.kind] * (token.words or _is_tag(token.kind))
        for zone, token in zip(_assign_zones(page), page.tokens)
    )
    blocks = _iter_text_blocks(page.tokens)
    overlapping = [
        text
        for span, text in blocks
        if span.start < best_span.stop and best_span.start < span.stop
    ]
    return ("\n".join(overlapping),)


def extract_main_text(
    pages: DataFrame, weights: Weights, html: str = "html"
) -> DataFrame:
    """Add or replace ``text``: the blocks overlapping the best span, one per line, in page order.

    Character references are decoded and whitespace within a block is collapsed. Boilerplate inside
    the span, such as an advert, is removed. Ties go to the first span. A null page, or one without
    words, produces empty text. All rows are preserved, including duplicates.
    """
    return with_computed(
        pages,
        partial(_extract_page_text, dict(weights)),
        [to_utf8(html)],
        "text string",
    )
