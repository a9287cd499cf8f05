"""Apply allow and block rules to URLs using a sort-merge range join.

With its labels reversed, ``example.net`` becomes ``net.example.``, so the keys of a host and all
its subdomains form one interval in sort order. Rule intervals are either nested or disjoint, so
a single pass over the sorted rules and URLs needs only a stack of the active rules.

URLs are range-partitioned on sampled boundaries, with a salt to split skewed hosts. Each rule is
replicated to every partition its interval overlaps. Neither table is broadcast, so both may be large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedlens.llm.batches import iter_rows, to_batches
from feedlens.llm.ranges import sample_range_boundaries, zone

ALLOW, BLOCK = "allow", "block"
CUT_CHARS = 256

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_VERDICT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        **dict.fromkeys(("host", "path", "rule", "verdict"), pa.string()),
    }
)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _host_key() -> Column:
    return F.concat(
        F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(".")
    ).alias("key")


@dataclass
class _HostRules:
    """The rules for one host. They apply to every host key that starts with ``key``."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != BLOCK:
            self.verdicts[path] = verdict
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[str, str]]:
        """Yield the name and verdict of each rule whose path is a prefix of ``path``."""
        for prefix in {
            path[:length] for length in self.path_lengths
        } & self.verdicts.keys():
            yield self.host + prefix, self.verdicts[prefix]


def _match_sorted_urls(rows: Iterable[tuple], default: str) -> Iterator[tuple]:
    """Match URLs to rules. Rows must be sorted by key, with rules (non-null verdict) first on ties."""
    stack: list[_HostRules] = []
    for key, page_id, host, path, verdict in rows:
        while stack and not key.startswith(stack[-1].key):
            stack.pop()
        if verdict is None:
            matches = (
                rule for rules in reversed(stack) for rule in rules.fitting(path)
            )
            best_match = max(
                matches, key=lambda rule: len(rule[0]), default=(None, default)
            )
            yield page_id, host, path, *best_match
        else:
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key, host))
            stack[-1].add(path, verdict)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's. The longest combined host and path takes precedence; ties go
    to the longer host, then to ``block``. If no rule matches, the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased; the path
    follows up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. A rule with
    a null path matches all paths, and one with a null host or an unknown verdict is ignored. IDs
    may be null or duplicated, and other columns are ignored.
    """
    url = F.coalesce(F.make_valid_utf8("url"), F.lit(""))
    urls = pages.select(
        F.col("page_id").cast("long"),
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        F.shiftrightunsigned(F.xxhash64("page_id", "url"), 1).alias("salt"),
    ).select("*", _host_key())
    valid_rules = (
        rules.where(F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .select(_ascii_lower(F.col("host")).alias("host"), "path", "verdict")
        .fillna({"path": ""})
        .select("*", _host_key())
    )
    boundaries = sample_range_boundaries(
        urls.select(F.substring("key", 1, CUT_CHARS), "salt"), pages.count()
    )

    def get_range_id(key: Column | str, salt: Column | str) -> Column:
        return F.shiftright(zone(boundaries, key, salt), 1).cast("int")

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches, "key", "page_id", "host", "path", "verdict")
        return to_batches(_match_sorted_urls(rows, default), _VERDICT_SCHEMA)

    # Keys end with ".", so the next character, "/", gives an exclusive upper bound.
    # URL salts are non-negative, so a salt of -1 sorts before every URL with the same key.
    upper_bound = F.regexp_replace("key", r"\.\z", "/")
    range_ids = F.sequence(
        get_range_id("key", F.lit(-1)), get_range_id(upper_bound, F.lit(-1))
    )
    return (
        urls.withColumn("range", get_range_id("key", "salt"))
        .unionByName(
            valid_rules.withColumn("range", F.explode(range_ids)),
            allowMissingColumns=True,
        )
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key", F.asc_nulls_last("verdict"))
        .mapInArrow(match_partition, from_arrow_schema(_VERDICT_SCHEMA))
    )
