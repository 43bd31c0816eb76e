"""Tests for CLI commands not covered elsewhere and for runtime environment requirements."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from chartloom.cli import main
from chartloom.runtime.scratch import new_scratch_path
from chartloom.sources.database import Database
from chartloom.sources.deliveries import Deliveries
from chartloom.streaming.landing import LatestResourceJob
from tests import clinic
from tests.clinic import patient
from tests.support import DuckDbClient, assert_same_rows, collect_sorted


def test_query_writes_result_to_table_named_after_query(
    spark, sample, sample_sql, tmp_path
):
    assert (
        main(
            [
                "query",
                "observation_summary",
                "--tables",
                sample,
                "--output",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        DuckDbClient(tmp_path).run("FROM observation_summary"),
        sample_sql.expected("observation_summary"),
    )


def test_flatten_keeps_valid_json_and_quarantines_malformed_lines(spark, tmp_path):
    # The second line is intentionally truncated.
    source = clinic.write_files(
        tmp_path / "in", {"a.ndjson": ['{"id": "x"}', '{"id', ""]}
    )
    assert (
        main(["flatten", "--source", source, "--output", str(tmp_path / "out")], spark)
        == 0
    )
    staged = DuckDbClient(tmp_path / "out")
    assert collect_sorted(
        staged.run("SELECT pos, json FROM resources WHERE NOT malformed")
    ) == [(1, '{"id": "x"}')]
    assert collect_sorted(staged.run("FROM quarantine")) == [("a.ndjson", 2, '{"id')]


def test_land_ingests_each_line_exactly_once_after_interrupted_run(spark, tmp_path):
    tables = Database(spark, tmp_path / "tables")
    first_batch = {
        "e1/a.ndjson": [patient("ann"), patient("bob")],
        "e1/manifest.json": {},
    }
    tables.append(
        "export_lines",
        clinic.make_deliveries(spark, first_batch).lines.where("line_no = 1"),
    )

    for files in (first_batch, {"e2/a.ndjson": [patient("ann")]}, {}):
        source = clinic.write_files(tmp_path / "raw", files)
        assert main(["land", "--source", source, "--tables", tables.folder], spark) == 0

    assert collect_sorted(tables["json_files"], "file_path", "kind") == [
        ("e1/manifest.json", "manifest")
    ]
    latest_resources = LatestResourceJob(tables, tmp_path / "state").catch_up()
    assert collect_sorted(latest_resources, "resource_id", "deliveries") == [
        ("ann", 2),
        ("bob", 1),
    ]


def test_watch_is_idempotent_without_new_data(spark, sample, tmp_path, capsys):
    reports = []
    for _ in range(2):
        assert (
            main(
                ["watch", "drug-eras", "--tables", sample, "--state", str(tmp_path)],
                spark,
            )
            == 0
        )
        reports.append(capsys.readouterr().out)
    assert reports[0] == reports[1]
    assert [batch.name for batch in tmp_path.glob("eras/changes/*")] == ["batch_id=0"]


def test_update_rejects_start_folder_without_complete_conversion(spark, tmp_path):
    args = [
        "--source",
        str(tmp_path),
        "--state",
        str(tmp_path / "state"),
        "--start-from",
        str(tmp_path),
    ]
    with pytest.raises(ValueError, match="no complete conversion"):
        main(["update", *args], spark)


def test_missing_argument_exits_with_usage_error():
    with pytest.raises(SystemExit, match="2"):
        main(["convert", "--source", "somewhere"])


def test_reads_non_ascii_file_names_when_jvm_encoding_is_ascii(spark, tmp_path):
    source = clinic.write_files(tmp_path, {"zoë.json": patient("zoe")})
    original_encoding = spark._jvm.System.setProperty("sun.jnu.encoding", "US-ASCII")
    try:
        assert collect_sorted(
            Deliveries.from_folder(spark, source).files, "file_path"
        ) == [("zoë.json",)]
    finally:
        spark._jvm.System.setProperty("sun.jnu.encoding", original_encoding)


def test_explicit_config_overrides_session_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=stub_context), "any")
