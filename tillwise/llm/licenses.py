"""License detection in documents.

Each text is scanned in a single pass with a suffix automaton built from all templates. Long matches
are chained into spans in template order, so notices are detected despite inserted names, missing
words or line breaks. When several templates match the same passage, the best match is selected.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.automaton import SuffixAutomaton
from tillwise.llm.license_texts import (
    BASE_LICENSE_PHRASES,
    LICENSE_NOTICES,
    LICENSE_PHRASES,
)
from tillwise.llm.tasks import cache_on_workers, to_utf8, with_computed

# Minimum length of a notice match and maximum gap between chained matches, both in words.
SHORTEST_MATCH, WIDEST_GAP = 4, 20

_SEPARATORS = bytes(
    set(range(0x80)) - set((string.ascii_letters + string.digits).encode())
)
_NORMALIZATION_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()
_SCAN_SCHEMA = (
    "n_words long, score double, "
    "spans array<struct<label string, start long, end long, coverage double, base boolean>>"
)


class LicenseTemplate(NamedTuple):
    """Labeled license text that matches at ``min_coverage`` or above; 1 requires an exact match."""

    label: str
    text: str
    min_coverage: float = 1.0
    base: bool = False


TEMPLATES = (
    *(
        LicenseTemplate(label, text, base=True)
        for text, label in BASE_LICENSE_PHRASES.items()
    ),
    *(LicenseTemplate(label, text) for text, label in LICENSE_PHRASES.items()),
    *(LicenseTemplate(label, text, 0.7) for text, label in LICENSE_NOTICES.items()),
)


class _MatchChain(NamedTuple):
    covered: int
    start: int
    end: int
    template_end: int


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _find_best_chains(matches: list[tuple[int, int, int]]) -> Iterator[_MatchChain]:
    """Yield the highest-coverage chain ending at each (end, template_end, length) match."""
    active_chains: list[_MatchChain] = []
    max_length = max(length for _, _, length in matches)
    for end, template_end, length in sorted(matches):
        active_chains = [
            chain
            for chain in active_chains
            if end - chain.end <= max_length + WIDEST_GAP
        ]
        best_chain = _MatchChain(length, end - length, end, template_end)
        for chain in active_chains:
            deltas = end - chain.end, template_end - chain.template_end
            covered = chain.covered + min(length, *deltas)
            if (
                min(deltas) > 0
                and deltas[0] <= length + WIDEST_GAP
                and covered > best_chain.covered
            ):
                best_chain = _MatchChain(covered, chain.start, end, template_end)
        active_chains.append(best_chain)
        yield best_chain


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate]):
        template_words = [_tokenize(template.text.encode()) for template in templates]
        self._templates = templates
        self._sizes = list(map(len, template_words))
        self._automaton = SuffixAutomaton(template_words)
        self._shortest = min([SHORTEST_MATCH, *self._sizes])

    def _notices(
        self, matches: dict[int, list], n_words: int
    ) -> tuple[float, list[tuple]]:
        """Return the highest notice coverage and the accepted spans, skipping any in a better match."""
        chains = [
            (self._sizes[template_idx] - 2 * chain.covered, chain, template_idx)
            for template_idx, template_matches in matches.items()
            for chain in _find_best_chains(template_matches)
        ]
        max_coverage = 0.0
        spans = []
        matched_mask = bytearray(n_words)
        for _, chain, template_idx in sorted(chains):
            template = self._templates[template_idx]
            coverage = chain.covered / self._sizes[template_idx]
            max_coverage = max(max_coverage, coverage)
            length = chain.end - chain.start
            has_low_overlap = 2 * matched_mask.count(1, chain.start, chain.end) < length
            if coverage >= template.min_coverage and has_low_overlap:
                matched_mask[chain.start : chain.end] = b"\1" * length
                spans.append(
                    (template.label, chain.start, chain.end, coverage, template.base)
                )
        return max_coverage, spans

    def scan(self, text: bytes) -> tuple[int, float, list[tuple]]:
        words = _tokenize(text)
        phrase_spans = []
        maximal_matches = {}
        for end, max_length, state in self._automaton.matching_statistics(
            words, self._shortest
        ):
            occurrences = self._automaton.occurrences(state, max_length, self._shortest)
            for (template_idx, template_end), length in occurrences.items():
                template = self._templates[template_idx]
                if template.min_coverage < 1 and length >= SHORTEST_MATCH:
                    maximal_matches[
                        template_idx, end - length, template_end - length
                    ] = (end, template_end, length)
                elif length == self._sizes[template_idx]:
                    phrase_spans.append(
                        (template.label, end - length, end, 1.0, template.base)
                    )
        matches = defaultdict(list)
        for (template_idx, _, _), match in maximal_matches.items():
            matches[template_idx].append(match)
        coverage, notice_spans = self._notices(matches, len(words))
        spans = sorted(phrase_spans + notice_spans, key=lambda span: span[1:3])
        return len(words), 1.0 if phrase_spans else coverage, spans


def _format_labels(spans: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    text_col: str = "text",
) -> DataFrame:
    """Scan the full text of each document and add or replace the license detection columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Word
    positions are zero-based. The output columns are ``n_words``; ``spans`` (label, start, end,
    coverage, base) and their ``labels``; ``score``, the highest coverage of any template; and, for
    base templates only, ``n_base``, ``first_word``, ``last_word`` and ``base_labels``.

    Labels are deduplicated, sorted and comma-separated. Texts with no matches, including null and
    empty texts, get empty labels and null positions. All rows are preserved, including duplicates.
    Ties between notices are broken by template order.
    """
    if not all(_tokenize(template.text.encode()) for template in templates):
        raise ValueError("every template needs at least one word")
    get_scanner = cache_on_workers(docs.sparkSession, _LicenseScanner, tuple(templates))
    scanned = with_computed(
        docs, lambda text: get_scanner().scan(text), [to_utf8(text_col)], _SCAN_SCHEMA
    )
    base_spans = F.filter("spans", lambda span: span["base"])
    return scanned.withColumns(
        {
            "n_base": F.size(base_spans).cast("long"),
            "first_word": F.array_min(base_spans["start"]),
            "last_word": F.array_max(base_spans["start"]),
            "base_labels": _format_labels(base_spans),
            "labels": _format_labels(F.col("spans")),
        }
    )
