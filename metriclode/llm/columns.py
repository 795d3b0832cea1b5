"""Column helpers shared by the operators: word splitting, null handling and passthrough columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the named column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def remove_whitespace(text: Column, whitespace: str = ASCII_WHITESPACE) -> Column:
    """Remove every character in ``whitespace`` from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), whitespace, text)


class PassthroughColumns:
    """Temporarily renames the columns an operator does not read, to avoid name collisions.

    An operator transforms :attr:`rows` and passes its result to :meth:`restore`.
    """

    def __init__(self, df: DataFrame, *input_cols: str) -> None:
        names = df.columns
        self._original = {
            (
                name
                if name in input_cols and names.index(name) == i
                else f"_carried_{i}"
            ): name
            for i, name in enumerate(names)
        }
        self.rows = df.toDF(*self._original)

    def restore(self, df: DataFrame, result_cols: Sequence[str] = ()) -> DataFrame:
        """Select the remaining input columns under their original names, then ``result_cols``.

        Result columns replace input columns of the same name.
        """
        available_cols = set(df.columns)
        restored_cols = [
            F.col(temp_name).alias(name)
            for temp_name, name in self._original.items()
            if temp_name in available_cols and name.lower() not in result_cols
        ]
        return df.select(*restored_cols, *result_cols)
