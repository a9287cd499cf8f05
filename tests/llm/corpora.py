"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "salt",
        "id",
        "tag",
        "size",
        "shard",
        "digest",
        "unit",
        "copies",
        "runs",
    ),
    *(
        "edit",
        "node",
        "block",
        "length",
        "host",
        "path",
        "verdict",
        "paragraph",
        "score",
        "count",
    ),
)
DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "tu", "na", "ri"),
    "bb": ("sch", "ung", "ber", "ei", "tz", "ö"),
    "cc": ("eau", "oi", "que", "é", "ment", "ou"),
    "dd": ("при", "ко", "ст", "ва", "ен", "ы"),
    "ee": ("th", "ing", "wh", "ed", "ly", "a"),
    "ff": ("山", "川", "の", "日", "です", "本"),
}


def words(seed: object, num_words: int, lang: str = "aa") -> list[str]:
    """Generate words in a synthetic language, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    return " ".join(words(seed, num_words, lang))


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n "),
    (9004, "12 + 34 = 46 !"),
    (9005, "\n".join(generate_text(("long", line), 100) for line in range(400))),
    (9006, "one\u00a0word\u2003only \U0001f9ee <s> <|endoftext|> \x00 \u2581x  y"),
    (-7, "Lo"),
    *[(9007, generate_text("twice", 12))] * 2,
    (9008, generate_text("one id", 12)),
    (9008, generate_text("two texts", 14)),
    (None, generate_text("no id", 12)),
    (None, generate_text("twice", 12)),
    (None, None),
]


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: dict = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame of null-padded rows, with columns to test name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    extra_cols = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in schema
    }
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_cols)


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def brute_force_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's degree and its connected component's minimum ID by comparing all pairs."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for i, j in combinations(range(len(ids)), 2):
        if has_edge(i, j):
            degrees[i] += 1
            degrees[j] += 1
            if components[i] is not components[j]:
                for node in (merged := components[i] | components[j]):
                    components[node] = merged
    non_null_ids = [
        [ids[node] for node in component if ids[node] is not None]
        for component in components
    ]
    return [
        (degree, min(member_ids, default=None))
        for degree, member_ids in zip(degrees, non_null_ids)
    ]
