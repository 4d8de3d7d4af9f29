"""Command-line entry point for the training-data jobs: ``python -m merchlake.llm JOB SOURCE [options]``."""

from merchlake.cli import main
from merchlake.llm import jobs

AREAS = {
    "Extraction and filters": [
        jobs.page_texts,
        jobs.toxicity_scores,
        jobs.document_languages,
        jobs.filter_interactions,
    ],
    "Duplicates": [
        jobs.documents_without_boilerplate,
        jobs.exact_copies,
        jobs.simhash_duplicates,
        jobs.embedding_duplicates,
    ],
    "Tokens": [
        jobs.piece_round_trip,
        jobs.token_file_index,
        jobs.packed_sequences,
        jobs.best_fit_plan,
        jobs.best_fit_sequences,
    ],
    "Retrieval": [jobs.hard_negative_triples],
}

if __name__ == "__main__":
    main(areas=AREAS)
