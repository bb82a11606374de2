"""End-to-end pipeline tests on synthetic documents with injected toxicity, duplicates and contamination."""

from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from retrolens.functions.columns import create_local_df
from tests.llm.corpus import make_edge_case_rows, random_text

COLUMNS = ["doc_id", "text", "source", "toxicity", "size"]
QUESTION = random_text("question", 14)


def run_pipeline_stages(spark, data_dir, rows, labels):
    """Run the pipeline and return the output that ``run`` wrote for each stage, keyed by stage name."""
    tables = {
        "documents": create_local_df(
            spark,
            rows,
            "doc_id bigint, text string, source string, toxicity int, size int",
        ),
        "labels": create_local_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    output_dir = Path(
        corpus_pipeline.run(spark, str(data_dir))
        .inputFiles()[0]
        .removeprefix("file://")
    ).parents[1]
    return {
        name: pd.read_parquet(output_dir / f"{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    }


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    texts = [
        random_text(doc_id, 100) + " grawlix" * (doc_id % 5 == 0)
        for doc_id in range(200)
    ]
    texts += [
        texts[1],
        f"{texts[2]} with a small addition",
        f"{random_text('leak', 50)} {QUESTION.upper()}",
    ]
    rows = [
        (doc_id, text, [None, "a", "b"][(doc_id or 0) % 3], 7, 7)
        for doc_id, text in make_edge_case_rows(texts)
    ]
    return run_pipeline_stages(
        spark,
        tmp_path_factory.mktemp("corpus"),
        rows,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)],
    )


def get_removed_ids(stages, stage_name, input_ids):
    return set(input_ids) - set(stages[stage_name].doc_id)


def test_each_filter_removes_exactly_its_injected_cases(stages):
    assert get_removed_ids(stages, "toxicity", range(211)) == set(range(0, 200, 5))
    assert get_removed_ids(
        stages, "near_duplicates", stages["toxicity"].doc_id.dropna()
    ) == {200, 201}
    assert get_removed_ids(
        stages, "decontamination", stages["near_duplicates"].doc_id.dropna()
    ) == {202}


def test_mixing_upsamples_documents_and_sharding_assigns_unique_slots(stages):
    mixed_pdf = stages["mixing"]
    sharded_pdf = stages["sharding"]
    assert (
        mixed_pdf.doc_id.value_counts().max() == 2
        and mixed_pdf.text.isin(stages["decontamination"].text).all()
    )
    assert (
        sorted(sharded_pdf.text) == sorted(mixed_pdf.text)
        and not sharded_pdf.duplicated(["shard", "slot"]).any()
    )


def test_input_columns_pass_through_unchanged(stages):
    assert [list(stage_pdf) for stage_pdf in stages.values()] == [
        *[COLUMNS] * 4,
        [*COLUMNS, "shard", "slot"],
    ]
    assert (stages["sharding"][["toxicity", "size"]] == 7).all(axis=None)


def test_empty_input_produces_empty_stage_outputs(spark, tmp_path):
    assert all(
        stage_pdf.empty
        for stage_pdf in run_pipeline_stages(spark, tmp_path, [], []).values()
    )
