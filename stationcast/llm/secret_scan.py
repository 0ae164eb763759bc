"""Detect credentials in text: known formats by regex, unknown ones by entropy.

All logic is built from row-level column expressions, so a scan needs no shuffle and no Python worker.
"""

import math
import re
from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.corpus import text_or_empty
from stationcast.llm.expressions import sequence_to, bind_once, record, running_sum

ENTROPY_KIND = "entropy"

# Candidates are scanned in blocks of this many windows, stopping at the first block with a high-entropy window.
_BLOCK_WINDOWS = 128


@dataclass(frozen=True)
class SecretPattern:
    """A known secret format. A match counts only if its capture ``group`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy threshold for strings over ``alphabet``: flagged if any window reaches ``bits`` per character."""

    alphabet: str
    bits: float


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, group=2, shortest=12),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

# Ordered from narrowest to widest. A random 20-character window reaches its class's threshold about 90% of the time.
CHARACTER_CLASSES = (
    CharacterClass(hexdigits, 3.0),
    CharacterClass(ascii_uppercase + digits, 3.55),
    CharacterClass(ascii_lowercase + digits, 3.55),
    CharacterClass(ascii_letters + digits + "+/_-", 3.8),
)

# High-entropy false positives: words, numbers and paths made of them; UUIDs; example keys from documentation;
# placeholders; alphabet and digit sequences.
ALLOWLIST_PATTERNS = (
    r"^[-_/+]*+(?:(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{2,}+)*+|[A-Z]++|[0-9]++)[0-9]{0,4}+(?:[-_/+]++|$))++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?<![A-Za-z0-9])[A-Za-z0-9]{0,40}EXAMPLE(?:KEY)?$",
    r"(?i)example|placeholder|dummy|changeme",
    r"(?i)abcdefghij[a-z]{0,16}|0123456789",
)


@dataclass(frozen=True)
class SecretScanner:
    """Secret detection rules. Entropy candidates are runs of at least ``window`` characters of the last, widest class.

    ``allowed`` patterns suppress only the windows that their matches overlap, so a key next to an allowlisted word
    is still detected. Matches of the known patterns in ``shapes`` are always reported.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: Sequence[str] = ALLOWLIST_PATTERNS
    window: int = 20

    def spans(self, text: Column) -> Column:
        """Return findings as ``(kind, start, end)`` in code points, end exclusive, sorted by start and then rule order.

        Matches of one kind are leftmost and non-overlapping; matches of different kinds may overlap.
        """
        candidates = _find_matches(
            text, f"[{re.escape(self.classes[-1].alphabet)}]{{{self.window},}}"
        )
        matches_by_kind = [
            *(_match_secret_pattern(text, rule) for rule in self.shapes),
            F.filter(candidates, self._looks_random),
        ]
        sorted_spans = F.sort_array(
            F.concat(
                *(
                    _ranked(matches, rank)
                    for rank, matches in enumerate(matches_by_kind)
                )
            )
        )
        kinds = F.lit([*(rule.kind for rule in self.shapes), ENTROPY_KIND])
        return F.transform(
            sorted_spans,
            lambda span: record(kind=kinds[span.rank], start=span.start, end=span.end),
        )

    def _looks_random(self, candidate: Column) -> Column:
        allowlist_regex = "|".join(f"(?:{pattern})" for pattern in self.allowed) or "^$"
        return F.exists(
            F.split(candidate.value, allowlist_regex), self._has_random_window
        )

    def _has_random_window(self, value: Column) -> Column:
        """Check whether any window reaches the entropy threshold of the narrowest class that covers ``value``."""
        thresholds = (
            F.when(
                ~value.rlike(f"[^{re.escape(char_class.alphabet)}]"), char_class.bits
            )
            for char_class in self.classes
        )

        def scan_blocks(candidate: Column) -> Column:
            def is_high_entropy(start: Column) -> Column:
                block = F.substr(
                    candidate.letters, start, F.lit(_BLOCK_WINDOWS + self.window - 1)
                )
                return max_window_entropy(block, self.window) >= candidate.bits

            last_start = F.length(candidate.letters) - self.window + 1
            return F.exists(
                F.sequence(F.lit(1), last_start, F.lit(_BLOCK_WINDOWS)), is_high_entropy
            )

        has_high_entropy = bind_once(
            record(letters=value.cast("binary"), bits=F.coalesce(*thresholds)),
            scan_blocks,
        )
        return F.when(F.octet_length(value) >= self.window, has_high_entropy)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return all matches as ``(start, end, value)``. Offsets are derived from the lengths of matches and gaps."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = running_sum(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: record(
                start=end - F.length(value), end=end, value=value
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _match_secret_pattern(text: Column, rule: SecretPattern) -> Column:
    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, rule.pattern, rule.group))
            >= rule.shortest
        )

    matches = _find_matches(text, rule.pattern)
    return F.filter(matches, is_long_enough) if rule.shortest > 1 else matches


def _ranked(matches: Column, rank: int) -> Column:
    return F.transform(
        matches,
        lambda match: record(start=match.start, rank=F.lit(rank), end=match.end),
    )


def max_window_entropy(value: Column, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, of any ``window`` characters of an ASCII ``value``.

    A window's entropy is ``log2(window) - sum(n * log2(n)) / window`` over its character counts. The sum is updated
    incrementally, since each step changes only the counts of the characters entering and leaving the window.
    Returns null if the value is shorter than the window.
    """
    terms = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    deltas = F.lit([current - previous for previous, current in pairwise(terms)])

    def compute_min_total(chars: Column) -> Column:
        def slide_window(acc: Column, end: Column) -> Column:
            def update_total(overlap: Column) -> Column:
                def get_delta(position: Column) -> Column:
                    other_chars = F.replace(
                        overlap, F.substr(chars, position, F.lit(1)).cast("string")
                    )
                    return deltas[F.octet_length(overlap) - F.octet_length(other_chars)]

                return (
                    acc.total
                    + get_delta(end)
                    - F.when(end > window, get_delta(end - window)).otherwise(0.0)
                )

            start = F.greatest(end - window + 1, F.lit(1))
            total = bind_once(
                F.substr(chars, start, end - start).cast("string"), update_total
            )
            return bind_once(
                total,
                lambda x: record(
                    total=x, least=F.when(end >= window, F.least(acc.least, x))
                ),
            )

        initial_state = record(total=F.lit(0.0), least=F.lit(None).cast("double"))
        return F.aggregate(
            sequence_to(F.length(chars)), initial_state, slide_window
        ).least

    return (
        math.log2(window) - bind_once(value.cast("binary"), compute_min_total) / window
    )


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add ``secrets``, the :meth:`SecretScanner.spans` of each row's full text. Null or empty texts have no spans.

    Duplicate rows get identical spans, and empty input gives empty output. An existing ``secrets`` column is
    overwritten; all others are preserved.
    """
    return docs.withColumn("secrets", scanner.spans(text_or_empty()))


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    mask: str = "[SECRET]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace findings with ``mask``, merging adjacent or overlapping ones. Other texts, including nulls, are unchanged.

    If ``docs`` has ``length_column``, it is updated to the length of the redacted text.
    """
    text = F.col("text").cast("string")

    def mask_spans(spans: Column) -> Column:
        # With starts and ends sorted independently, the unmasked text is exactly the gaps from an end to the next start.
        ends = F.array_prepend(F.sort_array(spans.end), F.lit(0).cast("long"))
        starts = F.array_append(spans.start, F.length(text).cast("long"))
        gaps = F.zip_with(
            ends, starts, lambda end, start: record(after=end, length=start - end)
        )
        segments = F.filter(
            gaps,
            lambda gap, index: (gap.length > 0)
            | (index == 0)
            | (index == F.size(spans)),
        )

        # UTF-32 is fixed-width, so segments can be sliced without rescanning the text from the start each time.
        def extract_segments(utf32_bytes: Column) -> Column:
            parts = F.transform(
                segments,
                lambda gap: F.substr(utf32_bytes, 4 * gap.after + 1, 4 * gap.length),
            )
            return F.transform(
                parts,
                lambda part: F.decode(F.concat(F.lit(BOM_UTF32_BE), part), "UTF-32"),
            )

        return F.when(
            F.size(spans) > 0,
            F.array_join(bind_once(F.encode(text, "UTF-32"), extract_segments), mask),
        ).otherwise(text)

    redacted = docs.withColumn(
        "text", bind_once(scanner.spans(text_or_empty()), mask_spans)
    )
    if length_column not in docs.columns:
        return redacted
    return redacted.withColumn(
        length_column, F.length("text").cast(docs.schema[length_column].dataType)
    )
