"""Tests for the corpus pipeline and CLI, using synthetic documents."""

from unittest.mock import patch

import pandas as pd
import pytest

import corpus_pipeline
from matinee import cli
from matinee.llm import jobs, queries
from matinee.llm.tables import SCHEMAS, tokenizer_file
from matinee.llm.tiles import on_tiles
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_df_with_extra_columns,
    build_edge_case_rows,
    generate_text,
)
from tests.llm.test_chat import EVENTS_SCHEMA
from tests.support import collect_sorted_rows, write_rows


@pytest.fixture
def data_dir(tmp_path):
    write_rows(
        tmp_path / "benchmark.parquet",
        [(1, generate_text(30, 40)), (2, None)],
        SCHEMAS["benchmark"],
    )
    return tmp_path


def test_each_stage_drops_only_its_target_documents(spark, data_dir, monkeypatch):
    footer = generate_text(31, 12)
    article = generate_text(32, 300)
    texts = {
        1: f"{article}\n{footer}",
        2: "BUY!!! $$$ NOW!!! " + " ### ".join(generate_text(33, 40).upper().split()),
        3: f"{article}\n{footer}",
        4: f"{generate_text(34, 90)}\n{footer}!",
        5: f"{article} and a different ending.",
        9: f"{article} {generate_text(37, 20)}",
        6: f"{generate_text(35, 90)} {generate_text(30, 40)}",
        7: None,
        8: generate_text(36, 5_000),
    }
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    write_rows(data_dir / "documents.parquet", rows + rows[-1:], SCHEMAS["documents"])
    stage_outputs = []
    materialize = corpus_pipeline.materialize
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_outputs.append(materialize(df)) or stage_outputs[-1],
    )

    encoded_df = corpus_pipeline.run(spark, str(data_dir))
    doc_ids_by_stage = [
        [row[0] for row in collect_sorted_rows(df)] for df in stage_outputs
    ]
    assert doc_ids_by_stage == [
        [1, 3, 4, 5, 6, 8, 8, 9],
        [1, 4, 6, 8, 8, 9],
        [1, 4, 6, 8],
        [1, 4, 8],
        [1, 4, 8],
    ]
    assert collect_sorted_rows(stage_outputs[3]) == [
        rows[0],
        (4, generate_text(34, 90), None, "web", len(generate_text(34, 90))),
        rows[-1],
    ]
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) > 0
        for row in encoded_df.collect()
    )


def test_line_dedup_limits_replication_of_near_duplicate_text(spark, data_dir):
    article = generate_text(38, 200)[:800]
    rows = [
        (
            doc_id,
            f"{article[: 13 * doc_id]}#{article[13 * doc_id :]}\n{' ' * 40}Read more about it.",
        )
        for doc_id in range(60)
    ]
    with patch("matinee.llm.lines.on_tiles", wraps=on_tiles) as on_tiles_spy:
        deduped_df = corpus_pipeline.line_dedup(
            spark, create_df_with_extra_columns(spark, rows), str(data_dir)
        )
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == rows[:1]
    assert on_tiles_spy.call_args.args[0].count() < 1.5 * len(rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
@pytest.mark.parametrize(
    "rows", [build_edge_case_rows(), []], ids=["odd rows", "no rows"]
)
def test_stages_handle_edge_cases_and_extra_columns(spark, data_dir, name, stage, rows):
    documents_df = create_df_with_extra_columns(spark, rows)
    result_df = stage(spark, documents_df, str(data_dir))
    assert name == "byte_pair_encoding" or result_df.dtypes == documents_df.dtypes
    assert (-(2**63) in {row.doc_id for row in result_df.collect()}) == bool(rows)


def test_jobs_run_from_the_command_line(spark, data_dir, monkeypatch):
    def run_job(job, *args, table=""):
        cli.main([job, *map(str, args), "--output", str(data_dir / job)], jobs.JOBS)
        return pd.read_parquet(data_dir / job / table)

    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    texts = [
        (1, generate_text(0, 50)),
        (2, generate_text(0, 50)),
        (3, generate_text(30, 40)),
        (4, "short"),
    ]
    input_args = "--documents-path", write_rows(
        data_dir / "texts.parquet", texts, DOCUMENTS_SCHEMA
    )
    pages_path = write_rows(
        data_dir / "pages.parquet", [(1, "http://a.org/ads/1", None)], SCHEMAS["pages"]
    )
    events_path = write_rows(
        data_dir / "events.parquet",
        [(1, 0, 0, 0, "message", "user", "hi")],
        EVENTS_SCHEMA,
    )
    filenames = queries.MERGE_RANKS, queries.SCORED_PIECES, queries.STREAM_TOKENIZER
    ranks_path, model_path, tokenizer_path = map(tokenizer_file, filenames)

    assert sorted(run_job("filter-quality", *input_args).doc_id) == [1, 2, 3]
    assert sorted(run_job("dedup-lines", *input_args).doc_id) == [1, 3, 4]
    assert sorted(run_job("dedup-documents", *input_args).doc_id) == [1, 3, 4]
    assert sorted(
        run_job(
            "decontaminate", *input_args, "--items-path", data_dir / "benchmark.parquet"
        ).doc_id
    ) == [1, 2, 4]
    assert run_job(
        "judge-urls", "--pages-path", pages_path, "--block", "b.org,org/ads/"
    ).verdict.tolist() == ["block"]
    assert run_job("format-chats", "--events-path", events_path).text.tolist() == [
        "[INST]hi[/INST]"
    ]
    assert (
        run_job(
            "score-documents",
            *input_args,
            "--training-path",
            input_args[1],
            "--n-classes",
            2,
        ).score
        < 0
    ).all()
    assert (
        run_job(
            "count-tokens", *input_args, "--model", model_path, "--by", "doc_id"
        ).n_tokens.nunique()
        == 3
    )
    assert list(run_job("encode-documents", *input_args, "--ranks", ranks_path)) == [
        "doc_id",
        "ids",
    ]
    assert (
        len(
            run_job(
                "pack-tokens",
                *input_args,
                "--tokenizer",
                tokenizer_path,
                "--end-id",
                0,
                table="shards",
            )
        )
        == 4
    )
