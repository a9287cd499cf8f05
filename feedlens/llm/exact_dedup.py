"""Find exact duplicates by comparing full byte strings in Patricia tries.

Texts are partitioned by length and content hash. Each reducer inserts the full bytes into a
compressed radix trie, whose leaves count the copies and track the one to keep. Each map task first
deduplicates its own input the same way, so a reducer receives a text only a few times per map task,
even if that text makes up a third of the corpus.

Keys are prefixed with their length and hash, so each such pair forms a subtree. Reducer input is
sorted by that pair. Spark's sorter spills pending subtrees, and completed ones are flushed from
the trie whenever it reaches its memory budget.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedlens.llm.batches import iter_rows, slice_batches, to_batch, to_batches
from feedlens.llm.frames import sanitized_text, salted_lookup_join
from feedlens.session import materialize

WHITE_SPACE = b" \t\n\v\f\r"
TRIE_BYTES = 16 << 20
_LENGTH_BYTES = 4
_DIGEST_BYTES = 32
_NODE_BYTES = 512

_MEMBER_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "chars": pa.int64(), "digest": pa.binary()}
)
_GROUP_SCHEMA = _MEMBER_SCHEMA.append(pa.field("copies", pa.int64()))
_STRING_SCHEMA = _GROUP_SCHEMA.append(pa.field("length", pa.int64())).append(
    pa.field("key", pa.binary())
)


@dataclass(slots=True)
class TrieLeaf:
    """A distinct byte string, its occurrence count, and the document to keep."""

    key: bytes
    doc_id: int | None
    chars: int
    copies: int = 1

    def absorb(self, other: TrieLeaf) -> None:
        """Merge a duplicate leaf. Keep the longest original text, then the smallest id (nulls last)."""
        best = min(
            self,
            other,
            key=lambda leaf: (-leaf.chars, leaf.doc_id is None, leaf.doc_id or 0),
        )
        self.doc_id, self.chars, self.copies = (
            best.doc_id,
            best.chars,
            self.copies + other.copies,
        )

    def summary(self) -> tuple[int | None, int, bytes, int]:
        """Return the kept document's id and length, the content hash, and the occurrence count."""
        digest = self.key[_LENGTH_BYTES : _LENGTH_BYTES + _DIGEST_BYTES]
        return self.doc_id, self.chars, digest, self.copies


@dataclass(slots=True)
class _TrieBranch:
    """An internal node whose keys share the prefix before ``position`` and branch on that byte."""

    position: int
    children: dict[int, _TrieBranch | TrieLeaf]


class PatriciaTrie:
    """A radix trie that branches only where keys differ. No key may be a prefix of another."""

    def __init__(self) -> None:
        self.root = _TrieBranch(0, {})
        self.size = 0

    def insert(self, leaf: TrieLeaf) -> None:
        """Insert a leaf, or merge it into the existing leaf with the same key."""
        key, position = leaf.key, 0
        nearest = self.root.children.get(key[0])
        while isinstance(nearest, _TrieBranch):
            children = nearest.children
            byte = key[nearest.position] if nearest.position < len(key) else None
            nearest = children.get(byte) or next(iter(children.values()))
        if nearest is not None:
            if nearest.key == key:
                nearest.absorb(leaf)
                return
            position = next(
                i for i, (a, b) in enumerate(zip(key, nearest.key)) if a != b
            )

        branch = self.root
        while branch.position < position:
            byte = key[branch.position]
            child = branch.children[byte]
            if isinstance(child, TrieLeaf) or child.position > position:
                child = branch.children[byte] = _TrieBranch(
                    position, {nearest.key[position]: child}
                )
            branch = child
        branch.children[key[position]] = leaf
        self.size += len(key) + _NODE_BYTES

    def drain(self) -> list[TrieLeaf]:
        """Clear the trie and return its leaves."""
        stack, leaves = [self.root], []
        self.root, self.size = _TrieBranch(0, {}), 0
        while stack:
            for child in stack.pop().children.values():
                (leaves if isinstance(child, TrieLeaf) else stack).append(child)
        return leaves


def _deduplicate_strings(
    subtrees: Iterable[Iterable[TrieLeaf]], trie_bytes: int
) -> Iterator[list[TrieLeaf]]:
    """Merge equal strings, draining the trie between subtrees once its size reaches ``trie_bytes``."""
    trie = PatriciaTrie()
    for subtree in subtrees:
        for leaf in subtree:
            trie.insert(leaf)
        if trie.size >= trie_bytes:
            yield trie.drain()
    yield trie.drain()


def _iter_trie_leaves(
    batches: Iterable[pa.RecordBatch], ignored_chars: bytes
) -> Iterator[TrieLeaf]:
    for doc_id, text in iter_rows(slice_batches(batches), "doc_id", "text"):
        content = text.encode().translate(None, ignored_chars)
        prefix = (
            len(content).to_bytes(_LENGTH_BYTES, "big")
            + hashlib.sha256(content).digest()
        )
        yield TrieLeaf(prefix + content, doc_id, len(text))


def find_exact_duplicates(
    docs_df: DataFrame, ignored_chars: bytes = WHITE_SPACE, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Group texts that are identical after removing the ASCII characters in ``ignored_chars``.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalized
    text) for each row. The row with the most characters is kept, with ties broken by smallest id
    (nulls last). Exactly one row per group is kept, even if entire rows are duplicated. Null text
    is treated as empty, texts may have any length, and other columns are ignored.
    """

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for leaves in _deduplicate_strings(
            ([leaf] for leaf in _iter_trie_leaves(batches, ignored_chars)), trie_bytes
        ):
            yield to_batch(
                [(*leaf.summary(), len(leaf.key), leaf.key) for leaf in leaves],
                _STRING_SCHEMA,
            )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(
            slice_batches(batches, "key"), "key", "doc_id", "chars", "copies"
        )
        rows_by_prefix = groupby(
            rows, lambda row: row[0][: _LENGTH_BYTES + _DIGEST_BYTES]
        )
        subtrees = (
            (TrieLeaf(*row) for row in subtree) for _, subtree in rows_by_prefix
        )
        for leaves in _deduplicate_strings(subtrees, trie_bytes):
            yield to_batch([leaf.summary() for leaf in leaves], _GROUP_SCHEMA)

    def hash_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return to_batches(
            (leaf.summary()[:3] for leaf in _iter_trie_leaves(batches, ignored_chars)),
            _MEMBER_SCHEMA,
        )

    texts_df = docs_df.select(F.col("doc_id").cast("long"), sanitized_text())
    groups_df = (
        texts_df.mapInArrow(combine_partition, from_arrow_schema(_STRING_SCHEMA))
        .repartition("length", "digest")
        .sortWithinPartitions("length", "digest")
        .mapInArrow(reduce_partition, from_arrow_schema(_GROUP_SCHEMA))
        .selectExpr("digest", "doc_id AS keep_id", "copies AS group_size")
    )
    # Reducers do not receive every duplicate's id, so join rows back to their group on the content hash.
    members_df = materialize(
        texts_df.mapInArrow(hash_documents, from_arrow_schema(_MEMBER_SCHEMA))
    )
    dedup_window = Window.partitionBy("digest", "doc_id").orderBy(F.desc("chars"))
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (
        F.row_number().over(dedup_window) == 1
    )
    return salted_lookup_join(members_df, groups_df, "digest", "doc_id").select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
