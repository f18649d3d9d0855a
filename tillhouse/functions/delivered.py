"""Type casting and inference for raw values from source files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A column type that accepts any value and preserves its raw text.
VERBATIM = "verbatim"

# Patterns a CSV field must match to be treated as numeric. JSON numbers are already validated by the parser.
_NUMBER_PATTERNS = {
    "bigint": r"^-?[0-9]+\z",
    "double": r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
}
_ZERO_PADDED = "^-?0[0-9]"


@dataclass(frozen=True)
class RawValue:
    """SQL for a value's raw text and whether it was a JSON string. `quoted` is null for CSV, where quotes imply no type."""

    text: str
    quoted: str

    def as_type(self, data_type: str) -> str:
        """Return SQL that casts the value to the given bronze type, yielding null on a type mismatch."""
        if data_type == VERBATIM:
            return self.text
        return f"if({self._written_as(data_type)}, try_cast({self.text} AS {data_type}), NULL)"

    def _written_as(self, data_type: str) -> str:
        if data_type == "string":
            return f"{self.quoted} IS NOT FALSE"
        if data_type == "boolean":
            return f"NOT {self.quoted} AND {self.text} IN ('true', 'false')"
        return f"coalesce(NOT {self.quoted}, {self.text} RLIKE r'{_NUMBER_PATTERNS[data_type]}')"

    def narrowest_type(self) -> Column:
        """Return an aggregate that infers the first of bigint, double, boolean and string to fit all values.

        Zero-padded numbers, such as postal codes, are inferred as strings. The result is null if there are no values.
        """
        non_null_count = f"count({self.text})"
        is_unpadded = f"{self.text} NOT RLIKE '{_ZERO_PADDED}'"
        when_clauses = " ".join(
            f"WHEN count({self.as_type(data_type)}) FILTER (WHERE {is_unpadded}) THEN '{data_type}'"
            for data_type in ("bigint", "double", "boolean")
        )
        return F.expr(
            f"CASE {non_null_count} WHEN 0 THEN NULL {when_clauses} ELSE 'string' END"
        )
