"""Rules that classify an expert's free-text label as hybrid or non-hybrid.

Download, preparation and reconciliation each have their own rule. The rules differ on rare spellings, and
stored file names depend on the result, so they are kept separate. The label audit reports where they disagree.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from fieldmark.functions import ColumnOrName, as_column
from fieldmark.functions.text import trimmed

# Class directory names, ordered by class index.
HYBRID = "hibrido"
NON_HYBRID = "nao_hibrido"
CLASSES = (HYBRID, NON_HYBRID)

# Lowercase labels that explicitly mean non-hybrid.
NEGATIVE_LABELS = ("n-h", "não-hibrido", "nao-hibrido", "non-hybrid")


@dataclass(frozen=True)
class LabelRule:
    """A label is hybrid if it equals one of ``words`` or contains one of ``fragments``, and is not in ``denials``."""

    words: tuple[str, ...]
    fragments: tuple[str, ...]
    denials: tuple[str, ...] = NEGATIVE_LABELS
    trims: bool = True

    def classify(
        self, label: ColumnOrName, hybrid_pattern: str | None = None
    ) -> Column:
        """Return the label's class. ``hybrid_pattern`` is an optional regex matching additional hybrid labels."""
        normalized = lower(trimmed(label) if self.trims else label)
        conditions = [
            normalized.isin(*self.words),
            *map(normalized.contains, self.fragments),
        ]
        if hybrid_pattern:
            conditions.append(normalized.rlike(f"(?iU){hybrid_pattern}"))
        is_hybrid = ~normalized.isin(list(self.denials)) & reduce(
            operator.or_, conditions
        )
        return when(is_hybrid, HYBRID).otherwise(NON_HYBRID)


# The spellings that each stage classifies as hybrid.
DOWNLOAD_RULE = LabelRule(
    words=("h",), fragments=("hybrid", "híbrido", "hibrido", "hìbrido", "hýbrido")
)
PREPARE_RULE = LabelRule(words=("h",), fragments=("hybr", "hí", "hibr"))
RECONCILE_RULE = LabelRule(
    words=("h", "híbrido"), fragments=("hybr",), denials=(), trims=False
)


def encode_label_strict(label: ColumnOrName) -> Column:
    """Encode exact matches of ``H`` as 1 and ``N-H`` as 0, and anything else as null."""
    label = as_column(label)
    return when(label == "H", 1).when(label == "N-H", 0)
