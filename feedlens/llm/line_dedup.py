"""Deduplicate runs of lines across and within documents, keeping the first occurrence.

Each document becomes a sequence of 128-bit line ids. The LCP intervals of a suffix array over these
sequences give the longest run starting at each line that also occurs earlier in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedlens.llm.batches import to_batch
from feedlens.llm.frames import row_key, sanitized_text
from feedlens.llm.suffix_array import (
    POSITION_KEY,
    SEQUENCE_KEY,
    find_longest_previous_matches,
)

BLANKS = " \t\v\f\r"

_EDIT_SCHEMA = pa.schema(
    {"text": pa.string(), "lines_removed": pa.int64(), "runs_removed": pa.int64()}
)


def _line_ids(docs: DataFrame) -> DataFrame:
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS))
    )
    hash_columns = [
        F.xxhash64(F.lit(name), "line").alias(name) for name in ("head", "tail")
    ]
    return (
        docs.select(row_key("doc_id", "text").alias("key"), sanitized_text())
        .select(
            "key.*", F.posexplode(F.array_remove(trimmed, "")).alias("position", "line")
        )
        .select(*POSITION_KEY, *hash_columns)
    )


def _remove_line_runs(
    text: str, runs: Iterable[tuple[int, int]]
) -> tuple[str | None, int, int]:
    """Return the text without ``runs`` (None if unchanged), and the removed line and run counts."""
    lines = text.split("\n")
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip(BLANKS)]
    removed_indices = set()
    runs_removed = 0
    run_end = 0
    for position, length in runs:
        # A run that ends where the previous one does is just a suffix of that maximal run.
        if position + length > run_end:
            run_end = position + length
            removed_indices.update(
                range(nonblank_indices[position], nonblank_indices[run_end - 1] + 1)
            )
            runs_removed += 1
    if not removed_indices:
        return None, 0, 0
    remaining_lines = (line for i, line in enumerate(lines) if i not in removed_indices)
    return (
        (
            ""
            if removed_indices.issuperset(nonblank_indices)
            else "\n".join(remaining_lines)
        ),
        len(removed_indices),
        runs_removed,
    )


def _deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Return each input ``row`` with updated text, plus ``lines_removed`` and ``runs_removed``."""

    @F.arrow_udf(from_arrow_schema(_EDIT_SCHEMA))
    def remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
        edits = [
            _remove_line_runs(text.as_py(), doc_runs) if doc_runs else (None, 0, 0)
            for text, doc_runs in zip(texts, runs.to_pylist())
        ]
        return to_batch(edits, _EDIT_SCHEMA).to_struct_array()

    runs = (
        find_longest_previous_matches(_line_ids(docs))
        .groupBy(*SEQUENCE_KEY)
        .agg(F.sort_array(F.collect_list(F.array("position", "length"))).alias("runs"))
    )
    new_text = F.coalesce("edit.text", "row.text")
    return (
        docs.select(row_key("doc_id", "text").alias("key"), F.struct("*").alias("row"))
        .select("key.*", "row")
        .join(runs, list(SEQUENCE_KEY), "left")
        .select("row", remove_runs(F.make_valid_utf8("row.text"), "runs").alias("edit"))
        .withColumn("row", F.col("row").withField("text", new_text))
        .select("row", "edit.lines_removed", "edit.runs_removed")
    )


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Remove every run of one or more lines that occurred earlier, with no minimum length.

    Each row gets ``doc_id``, its new ``text``, ``lines_removed`` and ``runs_removed``. The corpus
    is ordered by id (nulls last), then by line, so a line's first occurrence is always kept. Lines
    are trimmed before comparison. Blank lines are ignored, and are removed only when inside a
    removed run. A text that loses all its non-blank lines becomes empty.

    Null and empty texts are returned unchanged. Rows with the same id and text count as one
    document and get the same result; other rows that share an id are ordered by a hash. Texts may
    have any length, and other columns are ignored.
    """
    deduplicated = _deduplicate_lines(docs.select("doc_id", "text"))
    return deduplicated.select("row.*", "lines_removed", "runs_removed")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate lines, preserving all columns, and drop rows that become empty as a result.

    If present, ``n_chars`` is recomputed for modified texts. Other rows are returned unchanged.
    """
    row = F.col("row")
    is_modified = F.col("lines_removed") > 0
    is_emptied = is_modified & (row["text"] == "")
    if "n_chars" in docs.columns:
        length = F.length(row["text"]).cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(row["n_chars"])
        )
    # A filter would be pushed down below the UDF projection, causing the UDF to run twice.
    return _deduplicate_lines(docs).select(F.inline(F.when(~is_emptied, F.array(row))))
