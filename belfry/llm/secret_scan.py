"""Detect and redact credentials using regex patterns and sliding-window Shannon entropy.

Patterns match secrets with a known format, and entropy detects the rest. Within each long run of
key-like characters, a window slides over the substrings of each character class. A substring is
flagged if any window has about the entropy of random characters from that class.
Documents are scanned independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from belfry.llm.texts import sanitize_text
from belfry.llm.workers import map_values


class Pattern(NamedTuple):
    """A regex detection rule. Its `value` group must match at least `shortest` characters."""

    kind: str
    regex: str
    shortest: int


class CharacterClass(NamedTuple):
    """A key alphabet and its entropy threshold, `bits`, measured over `window` characters.

    Identifiers and paths can reach `bits` too, so word-like strings must also reach `sure_bits`.
    """

    kind: str
    characters: str
    window: int
    bits: float
    sure_bits: float = 0.0


class Finding(NamedTuple):
    """A span in code points, end exclusive. The secret itself begins at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int


PATTERNS = (
    Pattern(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    Pattern("access", r"(?P<value>AKIA[A-Z0-9]{16,})", 20),
    Pattern("hex", r"(?P<value>[0-9a-f]{24,})", 24),
)

# Ordered from smallest alphabet to largest. `bits` is the first percentile, rounded down, of the
# entropy of random keys exactly one window long. Longer keys have more windows that can reach it.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 20, 2.9, 3.0),
    CharacterClass("entropy_base36", "0-9A-Z", 20, 3.4, 3.6),
    CharacterClass("entropy_base36", "0-9a-z", 20, 3.4, 3.6),
    CharacterClass("entropy_base64", "0-9A-Za-z+/_-", 20, 3.6, 3.9),
)

# Avoid capturing groups: inside a possessive quantifier they can make `re` raise a SystemError.
_WORD = r"[a-z]*+(?:[A-Z]++[a-z]{2,}+)++|[A-Z]?[a-z]++|[A-Z]++"
_WORDS = rf"[/_+-]*+(?:(?:(?:{_WORD})(?:[0-9]++[A-Za-z]?)?|[0-9]++)(?:[/_+-]++|$))++"
_SAMPLE = r"(?i)(?>[^/_-]*?(example|placeholder|abcdefghij|0123456789))[^/_-]*+"

# High-entropy false positives. Each regex must fully match a candidate or character-class run.
ALLOW_LIST = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"sha(1-.{27}|256-.{43}|384-.{64}|512-.{86})",  # base64 integrity checksums
    _SAMPLE,  # placeholders and alphabets; exempts only that segment of a path or identifier
    r"[a-z]+|[A-Z]+|[0-9]+",  # one long word or number
    r"[a-z]*+([A-Z][a-z]{2,}+)++[0-9]*",  # camel case identifiers
    r"[/_+-]*+(([A-Z]?[a-z]++|[A-Z]++|[0-9]++)([/_+-]++|$))++",  # paths, slugs and snake case
)

_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int>>"
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), **dict.fromkeys(Finding._fields[1:], pa.int32())})
)


@dataclass(frozen=True)
class Scanner:
    """A configurable secret scanner. The allow list suppresses only entropy findings."""

    patterns: tuple[Pattern, ...] = PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def scan(self, text: str) -> list[Finding]:
        """Return findings sorted by start. Ties follow pattern order, with entropy last."""
        regex_hits = [
            Finding(pattern.kind, *match.span(), match.start("value"))
            for pattern in self.patterns
            for match in re.finditer(pattern.regex, text)
            if len(match["value"]) >= pattern.shortest
        ]
        seen = {(hit.value_start, hit.end) for hit in regex_hits}
        entropy_hits = [
            hit for hit in self._disordered(text) if (hit.start, hit.end) not in seen
        ]
        return sorted([*regex_hits, *entropy_hits], key=lambda hit: hit.start)

    def redact(self, text: str, placeholder: str) -> str:
        """Replace each secret with `placeholder`, merging overlapping secrets into one."""
        parts, cursor = [], 0
        for start, end in sorted((hit.value_start, hit.end) for hit in self.scan(text)):
            if start >= cursor:
                parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return placeholder.join([*parts, text[cursor:]])

    def _disordered(self, text: str) -> Iterator[Finding]:
        """Yield each span with a high-entropy window once, labeled by the first matching class."""
        if not self.classes:
            return
        for candidate in self._candidates(text):
            kinds: dict[tuple[int, int], str] = {}
            for kind, characters, window, bits, sure_bits in self.classes:
                run_regex = re.compile(f"[{characters}]{{{window},}}")
                for run in run_regex.finditer(text, *candidate):
                    threshold = (
                        max(bits, sure_bits) if re.fullmatch(_WORDS, run[0]) else bits
                    )
                    is_high_entropy = any(
                        h >= threshold for h in window_entropies(run[0], window)
                    )
                    if is_high_entropy and not self._is_allowed(run[0]):
                        kinds.setdefault(run.span(), kind)
            yield from (
                Finding(kind, start, end, start) for (start, end), kind in kinds.items()
            )

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of long key-like runs, excluding allow-listed placeholder segments."""
        alphabet = self.classes[-1].characters
        min_length = min(c.window for c in self.classes)
        for run in re.finditer(f"[{alphabet}]{{{min_length},}}", text):
            if self._is_allowed(run[0]):
                continue
            start = run.start()
            for segment in re.compile("[^/_-]+").finditer(text, *run.span()):
                if re.fullmatch(_SAMPLE, segment[0]) and self._is_allowed(segment[0]):
                    yield start, segment.start()
                    start = segment.end()
            yield start, run.end()

    def _is_allowed(self, value: str) -> bool:
        return any(re.fullmatch(regex, value) for regex in self.allow_list)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over `text`.

    The entropy is `log2(window) - sum(n * log2(n)) / window` over the character counts `n`. Each
    step changes only two counts, so the sum is updated in constant time.
    """
    n_log_n = [count * math.log2(count or 1) for count in range(window + 1)]
    counts, total = Counter(), 0.0
    for pos, char_in in enumerate(text):
        counts[char_in] += 1
        total += n_log_n[counts[char_in]] - n_log_n[counts[char_in] - 1]
        if pos >= window - 1:
            yield math.log2(window) - total / window
            char_out = text[pos - window + 1]
            total -= n_log_n[counts[char_out]] - n_log_n[counts[char_out] - 1]
            counts[char_out] -= 1


def find_secrets(docs: DataFrame, scanner: Scanner = Scanner()) -> DataFrame:
    """Scan each full text and add a `secrets` array of `kind`, `start`, `end` and `value_start`.

    All rows are preserved, including duplicates. A null or empty text gets an empty array. Empty
    input gives empty output, and other columns pass through unless named `secrets`.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text) for text in texts.to_pylist()], _FINDINGS_ARROW_TYPE
        )

    return docs.withColumn(
        "secrets",
        map_values(docs.sparkSession, sanitize_text(), scan_batch, _FINDINGS_SCHEMA),
    )


def redact_secrets(
    docs: DataFrame, scanner: Scanner = Scanner(), placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Redact secret values in `text`, preserving key names in assignments. Null texts stay null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = (
            scanner.redact(text, placeholder) for text in texts.to_pylist()
        )
        return pa.array([text or None for text in redacted_texts], pa.string())

    redacted = map_values(docs.sparkSession, sanitize_text(), redact_batch, "string")
    return docs.withColumn("text", coalesce(redacted, "text"))
