"""Fill-in-the-middle training texts: a document cut in three, with its middle moved to the end."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A run of letters is never cut; any other character is a unit of its own.
UNITS = regex.compile(r"([A-Za-z]+|[^A-Za-z])*")

FIELDS = "n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class FillInMiddle:
    """How texts are rearranged.

    ``plain_percent`` of the texts stay as they are. Of the others, ``suffix_first_percent``
    put the suffix before the prefix (form ``spm``), the rest the prefix first (``psm``).
    The three marks say which part follows. A text that is empty or holds a mark stays
    plain, so every output can be turned back into its text.
    """

    seed: int = 1
    plain_percent: int = 10
    suffix_first_percent: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        marks = (self.prefix_mark, self.suffix_mark, self.middle_mark)
        ends = {mark[i:] for mark in marks for i in range(1, len(mark))}
        if len(set(marks)) < 3 or not all(marks) or any(other.startswith(end) for end in ends for other in marks) or any(
            a in b for a in marks for b in marks if a is not b
        ):
            raise ValueError("marks must be three different texts that cannot overlap")

    def numbers(self, key: int | None) -> list[int]:
        """Four random numbers that depend on the seed and the document's key alone."""
        digest = hashlib.sha256(f"{self.seed}:{'' if key is None else key}".encode()).digest()
        return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]

    def rearranged(self, text: str, key: int | None) -> tuple[int, str, int | None, int | None, str]:
        """Units in the text, its form, code points before and in the middle, and the new text."""
        ends = [0, *UNITS.fullmatch(text).ends(1)]
        first, second, plain, order = self.numbers(key)
        n = len(ends) - 1
        marked = any(mark in text for mark in (self.prefix_mark, self.suffix_mark, self.middle_mark))
        if not n or marked or plain % 100 >= 100 - self.plain_percent:
            return n, "plain", None, None, text
        start, stop = sorted((ends[first % (n + 1)], ends[second % (n + 1)]))
        prefix, middle, suffix = self.prefix_mark + text[:start], self.middle_mark + text[start:stop], self.suffix_mark + text[stop:]
        if order % 100 < self.suffix_first_percent:
            return n, "spm", start, stop - start, suffix + prefix + middle
        return n, "psm", start, stop - start, prefix + suffix + middle

    def column(self, text: str | Column, key: str | Column) -> Column:
        """A struct of ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for each text.

        A null text counts as empty. Texts with the same key (a long, or null) are cut by the same
        random numbers, so reruns agree.
        """

        def run(texts: pa.Array, keys: pa.Array) -> pa.Array:
            rows = [self.rearranged(t.as_py() or "", k.as_py()) for t, k in zip(texts, keys)]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n", "form", "prefix_chars", "middle_chars", "output"])

        return F.arrow_udf(run, FIELDS)(text, key)

    def restored(self, output: Column, form: Column) -> Column:
        """The original text of an output of the given form."""
        marks = "|".join(rf"\Q{mark}\E" for mark in (self.prefix_mark, self.suffix_mark, self.middle_mark))
        parts = F.split(output, marks, -1)
        return (
            F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(output)
        )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form and cuts of every document, with digests of its new text and of the text restored from that."""
    rule = FillInMiddle()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", rule.column("text", "doc_id").alias("new"))
    form, output = F.col("new.form"), F.col("new.output")
    return docs.select(
        "doc_id", "new.n", "new.form", "new.prefix_chars", "new.middle_chars",
        F.sha2(output, 256).alias("output_sha256"),
        F.sha2(rule.restored(output, form), 256).alias("restored_sha256"),
    )
