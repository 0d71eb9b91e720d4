import pytest

import corpus_pipeline
from orderloom.llm.frames import stored
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    edited,
    prose,
    with_colliding_columns,
)
from tests.support import table

QUESTION = prose(-5000, 14)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Create a data directory with quality labels, a benchmark and an empty documents table."""
    directory = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n < 300)) for n in range(340)]
    table(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{directory}/labels.parquet"
    )
    table(spark, "item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        f"{directory}/benchmark.parquet"
    )
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{directory}/documents.parquet")
    return str(directory)


def test_each_stage_removes_only_its_target_documents(spark, data_dir):
    clean = [
        (n, prose(n, 100), "en", "hot" if n < 200 else "cold" if n < 250 else None)
        for n in range(300)
    ]
    clean.append((None, prose(900, 100), None, None))
    low_quality = [
        (n, prose(n, 100).replace(" ", " | "), "en", "hot") for n in range(300, 360)
    ]
    low_quality += [
        (360 + n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicates = [
        (400, prose(1, 100), "en", "cold"),
        (401, edited(prose(2, 100), 1, 1), "en", "cold"),
        clean[3],
    ]
    contaminated = [(500, f"{prose(500, 30_000)} {QUESTION.upper()}!", "en", "cold")]
    docs = with_colliding_columns(
        table(spark, DOCUMENTS_SCHEMA, clean + low_quality + duplicates + contaminated),
        "kept",
        "n_words",
        "epoch",
    )

    columns, rows_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
        rows = docs.collect()
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        assert_colliding_columns_preserved(rows, "kept", "n_words", "epoch")
        rows_by_stage[name] = sorted((row[:4] for row in rows), key=str)

    assert rows_by_stage["quality_rules"] == sorted(
        clean + duplicates + contaminated, key=str
    )
    assert rows_by_stage["near_dedup"] == sorted(clean + contaminated, key=str)
    assert rows_by_stage["decontamination"] == sorted(clean, key=str)
    dropped = [row for row in clean if row not in rows_by_stage["mixing"]]
    assert len(dropped) + len(rows_by_stage["mixing"]) == len(clean) and len(
        dropped
    ) == pytest.approx(60, abs=2)
    assert sum(row[3] == "hot" for row in dropped) >= 58
    assert rows_by_stage["sharding"] == rows_by_stage["mixing"]


def test_pipeline_handles_empty_corpus(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir)
    assert result.collect() == [] and result.columns[-2:] == ["shard", "slot"]
