"""Role-based masking for string columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MaskingPolicy:
    """Replaces a value with a fixed label for all but the privileged roles."""

    privileged_roles: Sequence[str]
    label: str

    def seen_by(self, role: str | None, value: Column) -> Column:
        """Return ``value`` if ``role`` is privileged, otherwise the mask label.

        The label replaces the entire column, including nulls, so a masked query plan never scans
        the stored values and cannot leak them through a filter, a grouping or an error.
        """
        return value if role in self.privileged_roles else F.lit(self.label)


# Masking policy for prescriber names.
NAME_MASK = MaskingPolicy(
    privileged_roles=("ACCOUNTADMIN", "DATA_ENGINEER"),
    label="***[REDACTED PHI - HIPAA MASKED]***",
)
