"""Run a corpus job: ``python -m coursemill.llm JOB --corpus FOLDER [options]``."""

from coursemill.cli import main
from coursemill.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.quality_scores,
        queries.toxicity_scores,
        queries.language_model_scores,
        queries.simhash_groups,
        queries.benchmark_overlap,
        queries.document_licences,
        queries.source_mix,
        queries.embedding_neighbours,
        queries.page_texts,
        queries.archived_pages,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
