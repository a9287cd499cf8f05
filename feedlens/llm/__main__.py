"""``python -m feedlens.llm COMMAND`` runs one corpus operator over stored tables."""

from feedlens.cli import main
from feedlens.llm import queries

COMMANDS = (
    queries.document_languages,
    queries.page_verdicts,
    queries.document_licenses,
    queries.exact_copies,
    queries.texts_without_repeated_lines,
    queries.near_duplicate_groups,
    queries.embedding_groups,
    queries.document_token_counts,
    queries.source_mix,
    queries.packed_pieces,
)

if __name__ == "__main__":
    main(entry_points={command.__name__: command for command in COMMANDS})
