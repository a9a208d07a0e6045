import hashlib
import random
from collections import Counter

import pytest

import corpus_pipeline
from oddsguard.llm.corpus import stored
from tests.llm.corpora import (
    assert_clashing_columns_kept,
    collect_multiset,
    junk,
    edge_case_rows,
    prose,
    table,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_document_rows(rows):
    return [
        (doc_id, text, None, ["a", "b", None][i % 3], len(text or ""))
        for i, (doc_id, text) in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def planted():
    """Return texts by doc_id: clean documents, junk, two duplicates of document 1, and one that quotes document 2."""
    rng = random.Random(10)
    texts = [prose(rng, rng.randint(100, 400)) for _ in range(150)] + [
        junk(rng, 200) for _ in range(50)
    ]
    texts += [
        texts[1],
        texts[1].replace(" ", "  ", 3),
        f"{prose(rng, 99)} ({texts[2][:400]}) {prose(rng, 99)}",
    ]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def folder(spark, planted, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    table(spark, make_document_rows(planted.items()), DOCUMENTS_SCHEMA).write.parquet(
        str(path / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id < 150)) for doc_id in range(0, 200, 2)]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        str(path / "labels.parquet")
    )
    return str(path)


def test_each_stage_transforms_previous_stage_output(spark, planted, folder):
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], folder)))
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
    filtered, deduplicated, spans_removed, mixed = (
        collect_multiset(df, "doc_id", "text", "n_chars") for df in stage_dfs[1:]
    )

    assert sorted(row[0] for row in filtered.elements()) == [*range(150), 200, 201, 202]
    assert sorted(row[0] for row in deduplicated.elements()) == [*range(150), 202]
    expected_texts = {doc_id: planted[doc_id] for doc_id in range(150)} | {
        202: planted[202].replace(planted[2][:400], "")
    }
    assert spans_removed == Counter(
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    )
    assert set(mixed) < set(spans_removed) and 1 < max(mixed.values()) <= 3
    expected_hashes = Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text, _ in mixed.elements()
    )
    assert (
        collect_multiset(corpus_pipeline.run(spark, folder), "doc_id", "decoded_sha256")
        == expected_hashes
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_clashing_columns_and_empty_input(
    spark, folder, name, stage
):
    operator_output_columns = (
        "score",
        "predicted",
        "spans",
        "size",
        "copies",
        "packed_ids",
    )
    docs_df = with_clashing_columns(
        table(spark, make_document_rows(edge_case_rows()), DOCUMENTS_SCHEMA),
        *operator_output_columns,
    )
    result_df = stored(stage(spark, docs_df, folder))
    if stage is corpus_pipeline.encode_tokens:
        assert collect_multiset(result_df, "doc_id") == collect_multiset(
            docs_df, "doc_id"
        )
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert_clashing_columns_kept(result_df)
    empty_df = stage(spark, docs_df.filter("false"), folder)
    assert empty_df.isEmpty() and empty_df.dtypes == result_df.dtypes
