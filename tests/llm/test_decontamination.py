"""Tests for decontamination, using synthetic benchmark items and leaks."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from propensity.llm import block_max_wand, jobs
from propensity.llm.arrays import RaggedArray, sizes_to_offsets
from propensity.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    replace_words,
    plain_words_of,
    generate_text,
    with_conflicting_columns,
)
from tests.plan_rules import get_query_plan

SCHEMA = "item_id long, question string, answer string"
ITEMS = [
    (item_id, generate_text(f"q{item_id}", 24), generate_text(f"a{item_id}", 8))
    for item_id in range(20)
]
LONG_ITEM = (20, generate_text("q", 400), generate_text("a", 40))
EDGE_CASE_ITEMS = [
    (21, None, None),
    (22, "one", ""),
    (None, None, generate_text("alone", 12)),
    ITEMS[0],
]


def _pad_passage(passage, offset=100):
    return f"{generate_text('before', offset)} {passage} {generate_text('after', 50)}"


@pytest.fixture(scope="module")
def items(frame):
    return with_conflicting_columns(
        frame([*ITEMS, LONG_ITEM, *EDGE_CASE_ITEMS], SCHEMA)
    )


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.1, 1.5, 3.0])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, block_size, threshold):
    monkeypatch.setattr(block_max_wand, "_CELLS_PER_GROUP", 5_000)
    rng = np.random.default_rng(0)
    frequencies = 1 / np.arange(1, 81) ** 0.8
    impacts = rng.random((150, 80)) * (rng.random((150, 80)) < frequencies)
    doc_ids, terms = np.nonzero(impacts)
    index = block_max_wand.BlockMaxIndex(
        terms, doc_ids, impacts[doc_ids, terms], block_size
    )
    queries = rng.random((60, len(index.vocabulary))) < np.linspace(0, 0.8, 60)[:, None]
    hits = index.search(
        RaggedArray(np.nonzero(queries)[1], sizes_to_offsets(queries.sum(axis=1))),
        threshold,
    )

    scores = queries @ impacts[:, index.vocabulary].T
    expected = [
        (*idx.tolist(), scores[tuple(idx)]) for idx in np.argwhere(scores >= threshold)
    ]
    assert expected
    assert_same_rows(zip(*(column.tolist() for column in hits)), expected)


def test_finds_leaks_regardless_of_offset_and_sharding(documents, items):
    _, question, answer = ITEMS[0]
    item_text = f"{question} {answer}"
    cases = [
        (_pad_passage(item_text, offset), [(0, 1.0, 1.0)])
        for offset in (0, 50, 63, 64, 127, 30_000)
    ]
    cases += [
        (item_text.upper().replace(" ", ",\n"), [(0, 1.0, 1.0)]),
        (f"{generate_text(1, 129)} {item_text}", [(0, 1.0, 1.0)]),
        (_pad_passage(replace_words(item_text, [5, 15])), [(0, 22 / 24, 1.0)]),
        (_pad_passage(question), [(0, 1.0, 0.0)]),
        (_pad_passage(" ".join(LONG_ITEM[1:])), [(20, 1.0, 1.0)]),
        (
            _pad_passage(f"{generate_text('alone', 12)} {item_text} {item_text}"),
            [(None, 1.0, 1.0), (0, 1.0, 1.0)],
        ),
        (_pad_passage(answer), []),
        (_pad_passage(" ".join(reversed(item_text.split()))), []),
        *[(text, []) for text in EDGE_CASE_TEXTS],
    ]
    docs = with_conflicting_columns(
        documents([text for text, _ in cases], [(0, cases[0][0])])
    )
    leaks = find_leaks(docs, items).collect()
    assert_same_rows(
        [
            (row.doc_id, row.item_id, row.question_overlap, row.answer_overlap)
            for row in leaks
        ],
        [
            (doc_id, *leak)
            for doc_id, (_, doc_leaks) in enumerate(cases)
            for leak in doc_leaks
        ],
    )
    assert_same_rows(find_leaks(docs, items, index_words=600), leaks)


def test_single_field_or_long_ngram_match_is_a_leak_despite_low_overlap(
    documents, frame
):
    answer = generate_text("short answer", 10)
    question = generate_text("short question", 10)
    rows = [
        (30, generate_text("asked", 50), answer),
        (31, question, generate_text("told", 50)),
        LONG_ITEM,
    ]
    items = frame([*ITEMS, *rows], SCHEMA)
    ngram = LONG_ITEM[1].split()[183:196]
    leaked = [_pad_passage(text) for text in (answer, question, " ".join(ngram))]
    clean = [
        _pad_passage(" ".join(words))
        for words in (ngram[:12], [*ngram[:12], "x", *ngram[1:]])
    ]
    docs = documents(leaked + clean)
    assert_same_rows(
        find_leaks(docs, items).drop("start", "bm25"),
        [(0, 30, 0.0, 1.0), (1, 31, 1.0, 0.0), (2, 20, 13 / 400, 0.0)],
    )
    assert_same_rows(
        drop_contaminated(docs, items), list(enumerate(clean, len(leaked)))
    )


def test_retrieval_matches_brute_force_verification(documents, frame):
    rng = random.Random(0)

    def sample_words(size):
        return [f"w{rng.randrange(12)}" for _ in range(size)]

    def get_ngrams(words, size):
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    def sample_excerpt(words):
        start = rng.randrange(len(words) + 1)
        return words[start : start + rng.choice([4, 4, 6, 10, 13])] + sample_words(
            rng.choice([1, 150])
        )

    qa_pairs = [
        [sample_words(rng.choice([0, 2, 5, 10, 16, 90])) for _ in "qa"]
        for _ in range(60)
    ]
    texts = [
        sum((sample_excerpt(q + a) for _ in range(n)), [])
        for q, a in qa_pairs
        for n in (1, 3, 6)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        short_ngrams, long_ngrams = set(get_ngrams(text, 4)), set(get_ngrams(text, 13))
        for item_id, (q, a) in enumerate(qa_pairs):
            starts = [
                i
                for i, ngram in enumerate(get_ngrams(q + a, 4))
                if ngram in short_ngrams
            ]
            covered = {i + offset for i in starts for offset in range(4)}
            question_hits = sum(i < len(q) for i in covered)
            counts = [(question_hits, len(q)), (len(covered) - question_hits, len(a))]
            matched = [count for count, size in counts if 5 * count >= 3 * size]
            has_long_ngram = not long_ngrams.isdisjoint(get_ngrams(q + a, 13))
            if starts and (
                len(matched) == 2 or max(matched, default=0) >= 10 or has_long_ngram
            ):
                expected.append((doc_id, item_id))
    assert len(expected) > 50

    items = frame(
        [(n, " ".join(q), " ".join(a)) for n, (q, a) in enumerate(qa_pairs)], SCHEMA
    )
    leaks = find_leaks(documents([" ".join(text) for text in texts]), items)
    assert_same_rows(leaks.select("doc_id", "item_id"), expected)


def test_scores_are_normalised_bm25(documents, frame):
    term_freqs = [
        Counter(f"{question} {answer}".split()) for _, question, answer in ITEMS
    ]
    doc_freqs = Counter(term for counts in term_freqs for term in counts)
    weights = {
        term: math.log(1 + (20.5 - doc_freqs[term]) / (doc_freqs[term] + 0.5))
        * tf
        / (tf + 1.2)
        for term, tf in term_freqs[3].items()
    }
    expected_score = sum(weights[term] for term in set(ITEMS[3][1].split())) / sum(
        weights.values()
    )
    [leak] = find_leaks(documents([ITEMS[3][1]]), frame(ITEMS, SCHEMA)).collect()
    assert (leak.item_id, leak.start, leak.bm25) == (
        3,
        0,
        pytest.approx(expected_score),
    )


def test_rows_with_null_or_duplicate_ids_are_checked_independently(documents, items):
    leaked = _pad_passage(" ".join(ITEMS[1][1:]))
    clean = with_conflicting_columns(documents(EDGE_CASE_TEXTS[:4], EDGE_CASE_ROWS))
    contaminated = with_conflicting_columns(
        documents(rows=[(None, leaked), (-5, leaked), (-5, leaked)])
    )
    assert_same_rows(drop_contaminated(clean.union(contaminated), items), clean)
    flags = flag_contaminated(clean.union(contaminated), items).select(
        "doc_id", "contaminated", "item_id"
    )
    expected = [(row.doc_id, False, None) for row in clean.collect()]
    assert_same_rows(flags, [*expected, (None, True, 1), (-5, True, 1), (-5, True, 1)])


def test_lists_all_matching_item_ids_per_document(documents, items):
    copies = [" ".join(ITEMS[item_id][1:]) for item_id in (12, 0, 7, 12)]
    docs = documents(
        [
            _pad_passage(" ".join(copies)),
            f"{copies[2]} {generate_text('alone', 12)}",
            "",
            None,
        ]
    )
    flags = flag_contaminated(docs, items, index_words=600).sort("doc_id").collect()
    assert [row.item_ids for row in flags] == [[0, 7, 12], [None, 7], [], []]


def test_empty_benchmark_keeps_all_documents(documents, frame):
    docs = documents(EDGE_CASE_TEXTS[:4])
    assert_same_rows(drop_contaminated(docs, frame([], SCHEMA)), docs)


def test_contamination_report_flags_verbatim_copies_in_sample(spark, sample_dir):
    def read_normalised_texts(table, key):
        rows = jobs.read_table(spark, sample_dir, table).select(key, "text").collect()
        return {row_id: f" {' '.join(plain_words_of(text))} " for row_id, text in rows}

    passages = read_normalised_texts("benchmark", "item_id").values()
    expected = [
        (doc_id, any(passage in text for passage in passages))
        for doc_id, text in read_normalised_texts("documents", "doc_id").items()
    ]
    assert sum(leaked for _, leaked in expected) > 10
    assert_same_rows(
        jobs.contamination_report(spark, sample_dir)[["doc_id", "contaminated"]],
        expected,
    )


@pytest.mark.parametrize("index_words", [100, 1_000])
def test_drop_contaminated_does_not_shuffle_text(
    documents, frame, as_if_large, index_words
):
    rows = [
        (n, generate_text(f"question {n}", 30), generate_text(f"answer {n}", 10))
        for n in range(6)
    ]
    clean = with_conflicting_columns(
        documents(["", generate_text("clean", 200)], EDGE_CASE_ROWS)
    )
    leaked = with_conflicting_columns(
        documents([f"{question} {answer}" for _, question, answer in rows])
    )
    result = drop_contaminated(
        clean.union(leaked), frame(rows, SCHEMA), index_words=index_words
    )
    assert "Exchange" not in get_query_plan(result, "simple")
    assert_same_rows(result, clean)
