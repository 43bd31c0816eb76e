"""Test vocabulary loads and incremental merges. The downloads and their malformed lines are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from chartloom.cli import main
from chartloom.plans import vocabulary
from chartloom.sources.database import Database, DraftRelease
from chartloom.sources.deliveries import read_download
from chartloom.vocabulary.downloads import Downloads
from chartloom.vocabulary.hierarchy import build_concept_sets
from tests import clinic
from tests.support import DuckDbClient, table, collect_sorted


def concept_line(concept_id, name="name", code="1", start="20200101"):
    return f"{concept_id}\t{name}\tDrug\tRxNorm\tIngredient\tS\t{code}\t{start}\t20991231\t"


def download(*concepts):
    return {
        "CONCEPT.csv": ["header", *concepts],
        "concept_relationship.csv": ["header"],
        "readme.txt": ["\t"],
    }


def create_downloads(spark, downloads):
    rows = [
        {
            "download_id": download_id,
            "file_name": name,
            "line_no": line_no,
            "line_text": line,
        }
        for download_id, files in downloads.items()
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return Downloads(table(spark, "vocab_lines", rows))


def test_malformed_line_or_missing_file_rejects_entire_download(spark):
    malformed_lines = [
        "1\tshort",
        concept_line(1) + "\t",
        concept_line("1.0"),
        concept_line(" 1"),
        concept_line("1 "),
        concept_line(2**63),
        concept_line(1, start="20200230"),
        " ",
    ]
    downloads = {
        n: download(concept_line(9), line) for n, line in enumerate(malformed_lines)
    }
    downloads |= {
        10: {"CONCEPT.csv": ["header"]},
        11: download(concept_line("", name="", start=""), ""),
    }
    report = (
        create_downloads(spark, downloads)
        .report.where("table_name = 'concept'")
        .drop("table_name")
    )
    assert collect_sorted(report) == [
        *(
            (n, 1, 1, 1, False, "malformed lines in concept")
            for n in range(len(malformed_lines))
        ),
        (10, 0, 0, 0, False, "no file for concept_relationship"),
        (11, 1, 4, 0, True, None),
    ]


def test_accepts_integers_within_type_range(spark):
    lines = {
        1: f"{2**63 - 1}\t-{2**63}\t1000000000\t+{2**31 - 1}",
        2: f"1\t1\t0\t{2**31}",
    }
    downloads = {
        n: download() | {"CONCEPT_ANCESTOR.csv": ["header", line]}
        for n, line in lines.items()
    }
    accepted = create_downloads(spark, downloads).accepted_rows("concept_ancestor")
    assert collect_sorted(accepted) == [
        (2**63 - 1, -(2**63), 1_000_000_000, 2**31 - 1, 1)
    ]


def test_every_rejection_is_logged_and_saved_even_if_nothing_loads(
    spark, tmp_path, caplog
):
    target = Database(spark, tmp_path)
    vocabulary.load(
        create_downloads(spark, {n: download("short") for n in range(30)}), target
    )
    assert list(target) == ["download_report", "malformed_lines"] and not any(
        tmp_path.glob("releases/*")
    )
    assert collect_sorted(target["malformed_lines"]) == [
        (n, "concept", "short") for n in range(30)
    ]
    assert target["download_report"].select("download_id").distinct().count() == 30
    assert caplog.text.count("is refused") == 30


def test_only_header_is_skipped_when_file_spans_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    files = download(*(concept_line(n) + "\r" for n in range(300)))
    folder = clinic.write_files(tmp_path / "a + b 100%", files)
    concepts = Downloads(read_download(session, folder, 1)).accepted_rows("concept")
    assert collect_sorted(concepts, "concept_id", "invalid_reason") == [
        (n, None) for n in range(300)
    ]


def test_cli_loads_replaces_rejects_and_merges_downloads(spark, tmp_path, capsys):
    target = str(tmp_path / "vocabulary")

    def run_command(command, name, files, *options):
        return main(
            [
                command,
                "--download",
                clinic.write_files(tmp_path / name, files),
                "--vocabulary",
                target,
                *options,
            ],
            spark,
        )

    def read_concepts():
        return collect_sorted(
            Database(spark, target)["concept"],
            "concept_id",
            "concept_name",
            "concept_code",
            "valid_start_date",
        )

    with pytest.raises(FileNotFoundError):
        run_command(
            "merge-vocabulary", "early", download(concept_line(1)), "--download-id", "1"
        )

    special_char_name = '"5" gauze, #2 \\ '
    assert run_command("load-vocabulary", "old", download(concept_line(7))) == 0
    assert (
        run_command(
            "load-vocabulary",
            "new",
            download(concept_line(1, special_char_name, "007")),
        )
        == 0
    )
    assert "largest vocabularies" in capsys.readouterr().out
    assert run_command("load-vocabulary", "damaged", download("1\tshort")) == 1
    partially_valid = download(concept_line(3), "short")
    assert (
        run_command(
            "merge-vocabulary", "half-sound", partially_valid, "--download-id", "1"
        )
        == 1
    )
    assert read_concepts() == [(1, special_char_name, "007", date(2020, 1, 1))]

    next_download = download(concept_line(1, "revised"), concept_line(2))
    assert (
        run_command("merge-vocabulary", "later", next_download, "--download-id", "2")
        == 0
    )
    assert [row[:2] for row in read_concepts()] == [(1, special_char_name), (2, "name")]


def test_merge_inserts_new_keys_once_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    target = Database(spark, tmp_path)
    vocabulary.copy(
        {
            "concept": table(
                spark, "concept", [{"concept_id": 1, "concept_name": "stored"}]
            )
        },
        target,
    )
    first = download(
        concept_line(1, "revised"),
        concept_line(2, "a"),
        concept_line(2, "b"),
        concept_line("", "keyless"),
    )
    second = download(
        concept_line(2, "c"), concept_line(3), concept_line("", "keyless")
    )
    downloads = create_downloads(
        spark, {5: first, 6: second | {"DOMAIN.csv": ["header", "Drug\tDrug\t13"]}}
    )

    def fail_on_domain(
        name, incoming, existing, original_additions=vocabulary.additions
    ):
        if name == "domain":
            raise InterruptedError
        return original_additions(name, incoming, existing)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(vocabulary, "additions", fail_on_domain)
        # Skip cleanup to simulate a killed job.
        patch.setattr(DraftRelease, "__exit__", lambda *_: None)
        vocabulary.merge(downloads, target)
    assert len(list(tmp_path.glob("releases/*/concept.parquet"))) == 2
    reader_before_retry = Database(spark, tmp_path)

    assert collect_sorted(vocabulary.merge(downloads, target).where("offered > 0")) == [
        (5, "concept", 4, 3, 4),
        (6, "concept", 3, 2, 6),
        (6, "domain", 1, 1, 1),
    ]
    expected = [
        (None, "keyless"),
        (None, "keyless"),
        (1, "stored"),
        (2, "a"),
        (2, "b"),
        (3, "name"),
    ]
    assert collect_sorted(target["concept"], "concept_id", "concept_name") == expected
    assert collect_sorted(
        vocabulary.merge(create_downloads(spark, {7: first}), target).where(
            "offered > 0"
        )
    ) == [(7, "concept", 4, 1, 7)]
    assert (
        collect_sorted(reader_before_retry["concept"], "concept_name") == [("stored",)]
        and reader_before_retry["domain"].isEmpty()
    )


def test_load_keeps_no_files_from_rejected_download(spark, tmp_path):
    target = Database(spark, tmp_path)
    rejected = download(concept_line(2), "short") | {
        "DOMAIN.csv": ["header", "Drug\tDrug\t13"]
    }
    vocabulary.load(
        create_downloads(spark, {1: download(concept_line(1)), 2: rejected}), target
    )
    client = DuckDbClient(tmp_path)
    assert collect_sorted(client.run("SELECT concept_id FROM concept")) == [(1,)]
    assert (
        client.run("FROM domain").num_rows
        == client.run("FROM concept_relationship").num_rows
        == 0
    )


def test_merge_preserves_existing_rows_when_download_id_is_reused(spark, tmp_path):
    target = Database(spark, tmp_path)
    initial = create_downloads(
        spark, {1: download(concept_line(1, "a")), 2: download(concept_line(1, "b"))}
    )
    first_update, second_update = (
        create_downloads(spark, {77: download(concept_line(n))}) for n in (2, 3)
    )
    vocabulary.load(initial, target)
    reports = [
        vocabulary.merge(downloads, target)
        for downloads in (initial, first_update, second_update, first_update)
    ]
    assert [
        collect_sorted(report.where("offered > 0"), "added", "rows_after")
        for report in reports
    ] == [[(0, 2), (0, 2)], [(1, 3)], [(1, 4)], [(0, 4)]]
    stored = Database(spark, tmp_path, as_stored=True)["concept"]
    assert collect_sorted(stored, "concept_id", "download_id") == [
        (1, 1),
        (1, 2),
        (2, 77),
        (3, 77),
    ]


def test_merge_rejects_unpartitioned_vocabulary(spark, tmp_path):
    unpartitioned = Database(spark, tmp_path)
    for name in ("concept", "concept_relationship"):
        unpartitioned.write(name, clinic.vocabulary(spark)[name])
    with pytest.raises(ValueError, match="merge into a copy"):
        vocabulary.merge(create_downloads(spark, {}), unpartitioned)


def test_concept_set_keeps_deprecated_root_but_excludes_deprecated_or_unknown_descendants(
    spark,
):
    concepts = [
        {"concept_id": n, "invalid_reason": "D" if n in (1, 3) else None}
        for n in (1, 2, 3, 5)
    ]
    pairs = [
        {"ancestor_concept_id": a, "descendant_concept_id": d}
        for a, d in [(1, 2), (1, 3), (1, 4), (9, 2), (9, 5)]
    ]
    tables = {
        "concept": table(spark, "concept", concepts),
        "concept_ancestor": table(spark, "concept_ancestor", pairs),
    }
    assert collect_sorted(build_concept_sets(tables, {1: [1], 2: [1, 9]})) == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (2, 5),
    ]
