"""Homomorphic multiset hashing of documents, using only built-in Spark functions.

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of these vectors
modulo a power of two. Fingerprints therefore depend on paragraph counts but not on their order, and
a paragraph can be inserted or deleted without reading the rest of the document.

A paragraph's lane values are small and zero-centred, so the sum is also a random projection of the
paragraph counts, and comparing two fingerprints estimates document similarity. The hash protects
against accidental collisions only, not adversarial ones.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    greatest,
    lit,
    lower,
    lpad,
    sha2,
    shiftleft,
    shiftright,
    split,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from belfry.llm.texts import sanitize_text

_BITS_PER_PARAGRAPH_LANE = 4


@dataclass(frozen=True)
class MultisetHash:
    """Builds fingerprints as array columns of `lanes` signed integers modulo `2 ** bits`.

    A paragraph is a non-empty line, with no normalization. Text that is null or has no paragraphs
    has an all-zero fingerprint.
    """

    lanes: int = 128
    bits: int = 32

    def __post_init__(self) -> None:
        if self.lanes < 1 or self.bits not in range(8, 61, 4):
            raise ValueError(
                "lanes must be positive, and bits a multiple of 4 from 8 to 60"
            )

    def of_text(self, text: Column) -> Column:
        """Compute the fingerprint of a full text."""
        return self.insert(array_repeat(lit(0).cast("long"), self.lanes), text)

    def insert(self, fingerprint: Column, text: Column) -> Column:
        """Return `fingerprint` with the paragraphs of `text` added."""
        return self._with_paragraphs(fingerprint, text, 1)

    def delete(self, fingerprint: Column, text: Column) -> Column:
        """Return `fingerprint` with the paragraphs of `text` removed."""
        return self._with_paragraphs(fingerprint, text, -1)

    def merge(self, left: Column, right: Column) -> Column:
        """Return the fingerprint of two documents' combined paragraphs."""
        return zip_with(left, right, lambda x, y: self._reduced(x + y))

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Dice similarity of two documents' paragraphs, from 0 to 1.

        Only identical fingerprints score 1. The standard error is at most `lanes ** -0.5`.
        """
        zero = lit(0.0)
        sq_dist = zip_with(left, right, lambda x, y: F.pow(x - y, 2))
        sq_sum = zip_with(left, right, lambda x, y: F.pow(x, 2) + F.pow(y, 2))
        sq_dist, sq_sum = (
            aggregate(col, zero, lambda a, b: a + b) for col in (sq_dist, sq_sum)
        )
        return greatest(zero, 1 - sq_dist / greatest(sq_sum, lit(1.0)))

    def to_hex(self, fingerprint: Column) -> Column:
        """Format the lanes as fixed-width lowercase hexadecimal, without separators."""
        digits = self.bits // 4
        mask = (1 << self.bits) - 1
        lanes = transform(
            fingerprint, lambda lane: lpad(F.hex(lane.bitwiseAND(mask)), digits, "0")
        )
        return lower(array_join(lanes, ""))

    def _with_paragraphs(self, fingerprint: Column, text: Column, sign: int) -> Column:
        paragraphs = array_remove(split(coalesce(text, lit("")), r"[\r\n]+"), "")
        digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

        def hash_lane(digest: Column, lane: Column) -> Column:
            top_bits = shiftright(xxhash64(lane, digest), 63 - _BITS_PER_PARAGRAPH_LANE)
            return top_bits.bitwiseOR(1) * sign

        return aggregate(
            digests,
            fingerprint,
            lambda acc, digest: transform(
                acc, lambda x, lane: x + hash_lane(digest, lane)
            ),
            lambda acc: transform(acc, self._reduced),
        )

    def _reduced(self, lane: Column) -> Column:
        """Reduce `lane` modulo `2 ** bits` to the signed remainder nearest zero."""
        return shiftright(shiftleft(lane, 64 - self.bits), 64 - self.bits)


def add_fingerprints(
    docs: DataFrame, scheme: MultisetHash = MultisetHash()
) -> DataFrame:
    """Add a `fingerprint` column computed from each full text. Keeps all rows, with no shuffle.

    Null or empty text has an all-zero fingerprint, and duplicate rows have identical fingerprints.
    Empty input yields empty output. Other columns pass through unless named `fingerprint`.
    """
    return docs.withColumn("fingerprint", scheme.of_text(sanitize_text()))
