from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pyarrow as pa
import pytest

from feedlens.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from feedlens.llm.suffix_array import (
    FAN_IN,
    POSITION_KEY,
    find_longest_previous_matches,
)
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, generate_text, table

SYMBOL_SCHEMA = dict.fromkeys((*POSITION_KEY, "head", "tail"), pa.int64())


@pytest.mark.parametrize("fan_in", [2, FAN_IN])
def test_longest_previous_matches_agree_with_brute_force(spark, fan_in):
    rng = random.Random(3)
    sequences = [rng.choices(range(3), k=rng.randint(1, 30)) for _ in range(25)]
    base = rng.choices(range(40), k=31)
    sequences += [
        [*base[:i], rng.randrange(60), *base[i + 1 :]] for i in range(0, 31, 3)
    ]
    sequences += [base, base[5:], base[:16], [7] * 23, [1, 2] * 14, *[[9, 8]] * 120]
    rng.shuffle(sequences)
    positions = [
        (seq_id, 0, offset)
        for seq_id, seq in enumerate(sequences)
        for offset in range(len(seq))
    ]
    suffixes = [sequences[seq_id][offset:] for seq_id, _, offset in positions]
    match_lengths = [
        max(
            (len(commonprefix([suffix, previous])) for previous in suffixes[:i]),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]

    rows = [
        (*pos, suffix[0] % 2, suffix[0]) for pos, suffix in zip(positions, suffixes)
    ]
    result_df = find_longest_previous_matches(
        table(spark, rows, SYMBOL_SCHEMA).select(*SYMBOL_SCHEMA), fan_in
    )
    assert collect_multiset(result_df) == Counter(
        (*pos, n) for pos, n in zip(positions, match_lengths) if n
    )


def test_removes_later_duplicates_of_line_sequences_of_any_length(spark):
    passage = generate_text("passage", 50)
    short_passage = generate_text("shorter", 49)
    null_id_duplicate = (None, generate_text("twice", 12))
    cases = [
        (1, f"a\nb\nc\n{passage}\nd\n{short_passage}", None, 0, 0),
        (2, "e\na\nb\nc\nf", "e\nf", 3, 1),
        (3, "g\nb\nh", "g\nh", 1, 1),
        (4, f"i\n{passage}\nj\n{short_passage}", "i\nj", 2, 2),
        (5, "\n  a\r\n\nb\t\n\nk\n", "\n\nk\n", 3, 1),
        (6, "e\na\n\n", "", 2, 1),
        (7, "l\nm\nl\nm\nl\nm\nn\nb\nc", "l\nm\nn", 6, 2),
        (8, "c\nb\nA\nB", "A\nB", 2, 2),
        *[(9, "g\nb\no", "o", 2, 1)] * 2,
        (None, "p\nq\nr", "r", 2, 1),
        (10, "p\nq", None, 0, 0),
        (*null_id_duplicate, "", 1, 1),
        *[(*row, None, 0, 0) for row in EDGE_CASE_ROWS if row != null_id_duplicate],
    ]
    expected = [
        (doc_id, text if deduped is None else deduped, *counts)
        for doc_id, text, deduped, *counts in cases
    ]
    assert collect_multiset(
        deduplicate_lines(table(spark, [case[:2] for case in cases]))
    ) == Counter(expected)


@pytest.mark.parametrize("operator", [deduplicate_lines, drop_repeated_lines])
def test_boilerplate_line_is_kept_only_in_first_document(spark, operator):
    boilerplate = generate_text("boilerplate", 9)
    unique_lines = [
        (generate_text(("above", n), 12), generate_text(("below", n), 12))
        for n in range(40)
    ]
    rows = [
        (n, f"{above}\n{boilerplate}\n{below}")
        for n, (above, below) in enumerate(unique_lines)
    ]
    expected = [
        rows[0],
        *[(n, "\n".join(lines)) for n, lines in enumerate(unique_lines) if n],
    ]
    assert collect_multiset(
        operator(table(spark, rows)).select("doc_id", "text")
    ) == Counter(expected)


def test_empty_table(spark):
    assert deduplicate_lines(table(spark, [])).collect() == []
