"""End-to-end tests for the pipeline and jobs, using a synthetic corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from propensity.llm import jobs
from propensity.sources.scratch import scratch_table
from tests.llm.corpus import replace_words, generate_text, with_conflicting_columns

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def _write_data_folder(frame, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        df = with_conflicting_columns(frame(tables.get(name, []), schema))
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def no_rows(frame, tmp_path_factory):
    return _write_data_folder(frame, tmp_path_factory.mktemp("no-rows"))


def test_each_stage_removes_expected_documents(spark, frame, tmp_path):
    benchmark_text = generate_text("item", 40)
    original = generate_text(0, 200)
    expected_removals = {
        "toxicity": [f"{generate_text(f'toxic {n}', 200)} blarg" for n in range(20)],
        "language_id": [None, "", "12345"],
        "near_duplicates": [original, original.upper(), replace_words(original, [50])],
        "decontamination": [f"{generate_text('leak', 100)} {benchmark_text}"],
    }
    clean_texts = [generate_text(n, 200, "bb" if n % 2 else "aa") for n in range(80)]
    texts = [
        *clean_texts,
        *(text for stage_texts in expected_removals.values() for text in stage_texts),
    ]
    rows = [
        (n, text, "bb" if n % 2 and n < 80 else "aa", [None, "a", "b"][n % 3])
        for n, text in enumerate(texts)
    ]
    data_dir = _write_data_folder(
        frame,
        tmp_path,
        documents=[*rows, rows[5], (None, generate_text("no id", 30_000), None, None)],
        labels=[(n, None if n % 9 else 1, int(n >= 80)) for n in range(95)],
        benchmark=[(0, benchmark_text), (1, None), (None, "")],
    )
    expected_removals["near_duplicates"].append(texts[5])

    docs = jobs.read_table(spark, data_dir, "documents")
    *filters, (_, mix) = corpus_pipeline.STAGES
    assert [name for name, _ in filters] == list(expected_removals)
    for name, stage in filters:
        filtered = scratch_table(stage(spark, docs, data_dir))
        assert filtered.dtypes == docs.dtypes
        assert Counter(
            row.text for row in docs.exceptAll(filtered).collect()
        ) == Counter(expected_removals[name])
        docs = filtered
    text_counts = Counter(row.text for row in mix(spark, docs, data_dir).collect())
    assert set(text_counts.values()) == {1, 2}
    assert set(text_counts) <= {row.text for row in docs.collect()}


def test_pipeline_handles_empty_tables(spark, no_rows):
    assert corpus_pipeline.run(spark, no_rows).isEmpty()


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            jobs.url_verdicts,
            "page_id:bigint,host:string,path:string,rule:string,verdict:string",
        ),
        (jobs.toxicity_scores, "doc_id:bigint,toxic:boolean,toxic_score:double"),
        (
            jobs.near_duplicate_components,
            "n_shingles:bigint,component_id:bigint,kept:boolean",
        ),
        (
            jobs.license_report,
            "n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint",
        ),
        (jobs.language_predictions, "held_out:boolean,lang_pred:string,score:double"),
        (
            jobs.language_model_scores,
            "n_tokens:bigint,n_known:bigint,train_tokens:bigint",
        ),
        (jobs.contamination_report, "doc_id:bigint,contaminated:boolean"),
        (
            jobs.mix_allocations,
            "size:bigint,source_size:bigint,target:double,taken:bigint",
        ),
        (jobs.quality_report, "n_repeat_words:bigint,base_failed:boolean,kept:boolean"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_handles_empty_tables(spark, no_rows, job, columns):
    result = job(spark, no_rows)
    assert columns in result.schema.simpleString()
    assert result.collect() == []
