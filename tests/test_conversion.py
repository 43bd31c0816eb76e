"""FHIR to OMOP conversion tests, mostly sharing one conversion of a small edge-case dataset."""

from __future__ import annotations

import json
from collections import Counter
from datetime import UTC, date, datetime

import pytest

from chartloom.cli import main
from chartloom.conversion.queries import source_file_ledger
from chartloom.conversion.resources import (
    parse_resources,
    read_resource_texts,
    select_resources,
)
from chartloom.conversion.run import Conversion
from chartloom.plans.convert import Release, convert
from chartloom.schemas.cdm import CDM_FIELDS, FACT_TABLES
from chartloom.sources.database import Database
from chartloom.sources.deliveries import Deliveries
from chartloom.sources.listing import FolderTree
from chartloom.sources.text_files import TextFiles
from tests import clinic
from tests.clinic import bundle, coded, encounter, fact, patient, ref, resource
from tests.support import DuckDbClient, assert_same_rows, day, make_df, collect_sorted

RACE_EXTENSION_URL = "http://hl7.org/fhir/us/core/StructureDefinition/us-core-race"
ETHNICITY_EXTENSION_URL = "http://profile.example/us-core-ethnicity"
MAIN_STREET_ADDRESS = {
    "line": ["1 Main St", "Floor 2"],
    "city": "Town",
    "postalCode": "01234",
}
LOADED_AT = datetime(2026, 2, 1, 12, tzinfo=UTC)


def condition(resource_id, code="disease", **fields):
    return fact("Condition", resource_id, code, **fields)


def observation(resource_id, code="test", **fields):
    return fact("Observation", resource_id, code, **fields)


def make_administration(resource_id, **fields):
    return fact(
        "MedicationAdministration",
        resource_id,
        "007",
        encounter=ref("Encounter/stay"),
        **fields,
    )


FACTS = [
    observation(
        "number",
        valueQuantity={"value": 0, "code": "mg", "unit": "milligram"},
        valueString="unused",
        encounter=ref("urn:uuid:stay"),
    ),
    observation(
        "worded",
        "history",
        valueCodeableConcept=coded(""),
        valueString="x" * 5000,
        encounter=ref("Encounter/gone"),
    ),
    observation(
        "coded",
        valueCodeableConcept=coded("positive"),
        valueQuantity={"code": "furlong"},
    ),
    observation("misfiled", "surgery", when="", issued="2015-01-02T23:30:00-08:00"),
    observation("cancelled", status="cancelled", when=None),
    observation("odd-case", status="Cancelled"),
    "",
    condition(
        "plain",
        clinicalStatus=coded("active"),
        abatementDateTime="2015-01-11",
        encounter=ref("Encounter/stay"),
    ),
    condition("remapped", "old", when=None, recordedDate="2015-02-10"),
    condition("dead-end", "dead-end"),
    condition("padded", " disease"),
    {**condition("local"), "code": coded("disease", "http://local.example")},
    {
        **condition("slashed", when="2016-01-01"),
        "code": coded("disease", clinic.SNOMED + "//"),
    },
    condition("as-history", "history", abatementDateTime="2019-01-01"),
    condition("as-test", "test"),
    condition("as-drug", "007"),
    condition("as-site", "site"),
    condition("refuted", verificationStatus=coded("refuted")),
    condition("partial", when="2015", recordedDate="2015-01-02"),
    condition("bad-end", abatementDateTime="2015-02-30"),
    condition("orphan", who="nobody", when=None),
    condition("of-rejected", who="undated"),
    condition(None, who="twice"),
    fact(
        "MedicationRequest",
        "stopped",
        "combination",
        when="2015-01-22",
        status="stopped",
    ),
    fact("MedicationRequest", "draft", "007", status="draft"),
    fact("MedicationRequest", "not-a-drug", "pump"),
    fact(
        "Procedure",
        "surgery",
        "surgery",
        performedPeriod={"start": "2020-01-01", "end": "2020-01-05"},
    ),
    fact("Procedure", "as-lab", "test", performedPeriod={"end": "2021-01-01"}),
    fact("Procedure", "halted", "surgery", status="stopped"),
    fact("Immunization", "shot", "vaccine", lotNumber="0042"),
    fact(
        "Immunization",
        "wrong-member",
        "vaccine",
        patient=None,
        subject=ref("Patient/ann"),
    ),
    fact("Immunization", "vague", "vaccine", when=None, occurrenceString="last spring"),
    make_administration(
        "by-context", context=ref("Encounter/twin"), effectivePeriod={"end": "never"}
    ),
    make_administration("empty-context", context={"reference": None}),
    make_administration("worded-context", context={"display": "on the ward"}),
    fact(
        "AllergyIntolerance",
        "allergy",
        "history",
        onsetDateTime="2001-01-01",
        criticality="high",
        type="allergy",
    ),
    fact(
        "Device",
        "pump",
        "pump",
        when="1999-01-01",
        udiCarrier=[{"deviceIdentifier": "0099"}],
    ),
    fact("Device", "mistake", "pump", status="entered-in-error"),
    # This line is intentionally truncated.
    '{"resourceType": "Condition", "id": "cut',
    resource("Claim", "ignored", subject=[ref("Patient/ann")]),
]

ENTITIES = [
    patient(
        "ann",
        gender="Female",
        extension=[
            {"url": RACE_EXTENSION_URL},
            {
                "url": RACE_EXTENSION_URL,
                "extension": [
                    {"url": "detailed"},
                    {"url": "ombCategory", "valueCoding": {"display": "R"}},
                ],
            },
            {
                "url": ETHNICITY_EXTENSION_URL,
                "extension": [
                    {"url": "text"},
                    {"url": "text", "valueString": "too late"},
                ],
            },
        ],
    ),
    None,
    patient("twice", gender="male", birthDate="1980"),
    patient("twice", gender=None, birthDate="1980-07"),
    patient("undated", birthDate=""),
    patient("impossible", birthDate="1981-02-29"),
    patient(None),
    resource(
        "Organization",
        "north",
        name="North",
        type=[coded("prov")],
        address=[MAIN_STREET_ADDRESS, {"city": "Other"}],
    ),
    resource("Organization", "north", name="Renamed", address=[{"city": "Moved"}]),
    resource("Organization", "south", address=[MAIN_STREET_ADDRESS]),
    resource(
        "Organization", "blank-state", address=[MAIN_STREET_ADDRESS | {"state": ""}]
    ),
    resource("Organization", "abroad", address=[{"country": "ZZ"}]),
    resource("Organization", "nowhere", address=[{"city": ""}]),
    resource(
        "Practitioner",
        "doc",
        gender="other",
        name=[
            {"prefix": ["Dr.", "Prof."], "given": ["Zoë", "", "B"], "family": "Quill"},
            {"family": "Maiden"},
        ],
        identifier=[
            {"system": "other", "value": "1"},
            {"system": "http://hl7.org/fhir/sid/us-npi", "value": "0002"},
        ],
    ),
    resource("Practitioner", "north", name=[{"prefix": [""]}]),
    encounter(
        "stay",
        participant=[{"individual": ref("Practitioner/doc")}],
        serviceProvider=ref("south"),
        **{"class": {"code": "IMP"}},
    ),
    encounter("twin", **{"class": {"code": "amb"}}),
    encounter("twin", period={"start": "2014-12-31T23:00:00+11:00", "end": ""}),
    encounter("planned", status="planned"),
    bundle(patient("nested")),
]

ESCAPED_PATIENT_JSON = '{"resourceType": "\\u0050atient", "id": "escaped", "birthDate": "2000", "gender": "other"}'

# The facts file sorts before the file containing the patients it references.
INPUT_FILES = {
    "a/facts.ndjson": FACTS,
    "b/zoë + 100%.json": json.dumps(bundle(*ENTITIES), indent=1),
    "c/single.json": ESCAPED_PATIENT_JSON,
    "c/empty.json": "",
    "c/blank.ndjson": [" \t\r"],
}


@pytest.fixture(scope="module")
def cdm(spark, tmp_path_factory):
    output = Database(spark, tmp_path_factory.mktemp("cdm"))
    release = Release(
        "O'Test",
        documentation_reference="handbook",
        etl_reference="runbook",
        loaded_at=LOADED_AT,
    )
    convert(
        clinic.make_deliveries(spark, INPUT_FILES),
        clinic.vocabulary(spark),
        output,
        release,
    )
    return output


@pytest.fixture(scope="module")
def sql(cdm):
    return DuckDbClient(cdm.folder)


@pytest.fixture(scope="module")
def select(sql):
    return lambda query: collect_sorted(sql.run(query))


@pytest.fixture(scope="module")
def loaded(sql):
    """Return loaded fact rows keyed by resource id, with table-specific columns given generic aliases."""
    rows = {}
    for table in FACT_TABLES:
        join_condition = f"cdm_table = '{table.name}' AND cdm_pk = {table.id}"
        query = f"FROM {table.name} JOIN etl_provenance ON {join_condition}"
        aliases = {
            table.concept: "concept",
            table.source_concept: "source",
            table.type_concept: "type",
        }
        aliases |= {
            table.start: "start",
            table.end: "end",
            table.source_value: "code",
            "visit_occurrence_id": "visit",
        }
        for row in sql.run(query).to_pylist():
            rows[row["source_id"]] = {
                aliases.get(column, column): value for column, value in row.items()
            }
    return rows


CONDITIONS, MEASUREMENTS, OBSERVATIONS, DRUGS, PROCEDURES, DEVICES = (
    table.name for table in FACT_TABLES
)

EXPECTED_FACTS = {
    "number": (
        MEASUREMENTS,
        {
            "value_as_number": 0,
            "value_source_value": None,
            "unit_concept_id": clinic.UNIT,
            "unit_source_value": "milligram",
            "visit": 1,
        },
    ),
    "worded": (
        OBSERVATIONS,
        {"value_as_string": "x" * 5000, "unit_concept_id": 0, "visit": None},
    ),
    "coded": (MEASUREMENTS, {"value_source_value": "positive", "unit_concept_id": 0}),
    "misfiled": (
        OBSERVATIONS,
        {"concept": 0, "source": clinic.SURGERY, "start": day(1)},
    ),
    "odd-case": (MEASUREMENTS, {"concept": clinic.TEST, "type": 32817}),
    "plain": (
        CONDITIONS,
        {
            "concept": clinic.DISEASE,
            "source": clinic.DISEASE,
            "end": day(10),
            "condition_status_source_value": "active",
            "visit": None,
        },
    ),
    "remapped": (
        CONDITIONS,
        {
            "concept": clinic.DISEASE,
            "source": clinic.OLD,
            "start": day(40),
            "end": None,
        },
    ),
    "dead-end": (CONDITIONS, {"concept": 0, "source": clinic.DEAD_END}),
    "padded": (CONDITIONS, {"concept": 0, "source": 0, "code": " disease"}),
    "local": (CONDITIONS, {"concept": 0, "source": 0, "code": "disease"}),
    "slashed": (CONDITIONS, {"concept": clinic.DISEASE}),
    "as-history": (OBSERVATIONS, {"concept": clinic.HISTORY, "unit_concept_id": None}),
    "as-test": (MEASUREMENTS, {"concept": clinic.TEST, "measurement_id": 1}),
    "as-drug": (DRUGS, {"concept": clinic.PILL, "end": day(1), "type": 32817}),
    "<no id>": (CONDITIONS, {"person_id": 3}),
    "stopped": (DRUGS, {"stop_reason": "stopped", "end": day(21), "type": 32838}),
    "not-a-drug": (DRUGS, {"concept": 0, "source": clinic.PUMP, "stop_reason": None}),
    "surgery": (PROCEDURES, {"start": date(2020, 1, 1), "end": date(2020, 1, 5)}),
    "as-lab": (MEASUREMENTS, {"start": day(1), "measurement_id": 5}),
    "shot": (DRUGS, {"concept": clinic.VACCINE, "lot_number": "0042"}),
    "by-context": (DRUGS, {"visit": 3, "end": day(1), "type": 32818}),
    "empty-context": (DRUGS, {"visit": 1}),
    "worded-context": (DRUGS, {"visit": None}),
    "allergy": (
        OBSERVATIONS,
        {"start": day(1), "value_as_string": "high", "value_source_value": "high"},
    ),
    "pump": (
        DEVICES,
        {
            "concept": clinic.PUMP,
            "unique_device_id": "0099",
            "end": None,
            "source_file": "facts.ndjson",
        },
    ),
}


@pytest.mark.parametrize("identity", EXPECTED_FACTS)
def test_fact_loads_into_expected_table_with_expected_values(loaded, identity):
    expected_table, expected_values = EXPECTED_FACTS[identity]
    assert loaded[identity]["cdm_table"] == expected_table
    assert {
        column: loaded[identity][column] for column in expected_values
    } == expected_values


def test_loads_only_expected_facts(loaded):
    assert loaded.keys() == EXPECTED_FACTS.keys()


def test_rejects_record_first_applicable_reason(select):
    assert dict(
        select(
            "SELECT reason, list(source_id ORDER BY source_id) FROM etl_rejects GROUP BY 1"
        )
    ) == {
        "malformed": ["?", "?"],
        "no_id": ["?"],
        "unknown_patient": ["of-rejected", "orphan", "wrong-member"],
        "excluded_status": [
            "cancelled",
            "draft",
            "halted",
            "mistake",
            "planned",
            "refuted",
        ],
        "no_date": ["undated", "vague"],
        "invalid_date": ["bad-end", "impossible", "partial"],
        "no_target_table": ["as-site"],
    }


def test_person_keeps_partial_birth_dates_and_maps_only_known_genders(select):
    columns = """person_id, person_source_value, gender_concept_id, year_of_birth, month_of_birth,
        day_of_birth, birth_datetime, race_source_value, ethnicity_source_value"""
    assert select(f"SELECT {columns} FROM person") == [
        (1, "ann", 8532, 1970, 5, 6, datetime(1970, 5, 6), "R", None),
        (2, "twice", 0, 1980, None, None, None, None, None),
        (3, "twice", 0, 1980, 7, None, None, None, None),
        (4, "escaped", 0, 2000, None, None, None, None, None),
    ]


def test_deduplicates_entities_keeping_first_and_locations_by_address(select):
    columns = "care_site_id, care_site_name, place_of_service_source_value, location_id"
    assert select(f"SELECT {columns} FROM care_site") == [
        (1, "North", "prov", 1),
        (2, None, None, 1),
        (3, None, None, 2),
        (4, None, None, 3),
        (5, None, None, None),
    ]
    assert select("SELECT location_id, state, location_source_value FROM location") == [
        (1, None, "1 Main St Town 01234"),
        (2, "", "1 Main St Town 01234"),
        (3, None, "<no address>"),
    ]
    assert select("SELECT provider_id, provider_name, npi FROM provider") == [
        (1, "Dr. Zoë B Quill", "0002"),
        (2, None, None),
    ]


def test_maps_encounters_to_visits(select):
    columns = """visit_occurrence_id, visit_concept_id, visit_start_date, visit_end_date,
        provider_id, care_site_id"""
    assert select(f"SELECT {columns} FROM visit_occurrence") == [
        (1, 9201, day(0), day(2), 1, 2),
        (2, 0, day(0), day(2), None, None),
        (3, 9202, day(-1), day(-1), None, None),
    ]


def test_observation_periods_ignore_procedures_devices_and_dropped_end_dates(select):
    assert select("FROM observation_period") == [
        (1, 1, day(-1), day(365), 32882),
        (2, 3, day(1), day(1), 32882),
    ]


def test_eras_group_drugs_by_ingredient_and_use_30_day_persistence_window(select):
    assert select("FROM drug_era") == [
        (1, 1, clinic.INGREDIENT_A, day(1), day(21), 5, 16),
        (2, 1, clinic.INGREDIENT_B, day(21), day(21), 1, 0),
    ]
    assert select("SELECT * EXCLUDE (condition_concept_id) FROM condition_era") == [
        (1, 1, day(1), day(40), 2),
        (2, 1, day(365), day(365), 1),
        (3, 3, day(1), day(1), 1),
    ]


def test_issues_are_counted_on_loaded_rows_only(select):
    assert {(issue, detail): n for issue, detail, n in select("FROM etl_issues")} == {
        ("gender_absent", ""): 1,
        ("gender_not_in_vocabulary", "male"): 1,
        ("gender_unmapped", "other"): 1,
        ("birth_year_only", ""): 2,
        ("birth_day_missing", ""): 1,
        ("race_absent", ""): 3,
        ("ethnicity_absent", ""): 4,
        ("provider_gender_unmapped", "other"): 1,
        ("visit_end_defaulted", ""): 1,
        ("visit_class_unmapped", "amb"): 1,
        ("onset_from_recorded_date", ""): 1,
        ("unknown_code_system", "http://local.example"): 1,
        ("code_not_found", "SNOMED: disease"): 1,
        ("no_standard_target", f"{clinic.DEAD_END}"): 1,
        ("mapped_to_standard", f"{clinic.OLD}:{clinic.DISEASE}"): 1,
        ("domain_refused", f"{clinic.SURGERY}:Procedure"): 1,
        ("domain_refused", f"{clinic.PUMP}:Device"): 1,
        ("rerouted", "observation"): 1,
        ("rerouted", "measurement"): 2,
        ("rerouted", "drug_exposure"): 1,
        ("drug_duration_unknown", ""): 2,
        ("device_date_is_manufacture", ""): 1,
    }


def test_summary_resource_counts_reconcile(select):
    counts = Counter()
    for section, name, n in select("FROM etl_summary"):
        counts["seen" if section == "seen" else name] += n
    duplicates, malformed = 1, 2
    assert (
        counts["seen"]
        == counts["etl_provenance"] + counts["rejected"] - malformed + duplicates
    )
    assert (counts["files"], counts["ingredient_pairs"]) == (len(INPUT_FILES), 6)


def test_all_tables_match_cdm_column_order_and_not_null_constraints(sql):
    assert len(CDM_FIELDS) == 32
    for name, fields in CDM_FIELDS.items():
        actual = sql.run(f'FROM "{name}"')
        assert actual.column_names == [field.name for field in fields]
        assert not [
            field.name
            for field in fields
            if field.required and actual[field.name].null_count
        ]


def test_output_includes_release_metadata_and_vocabulary(select):
    columns = "cdm_source_name, cdm_release_date, cdm_version, cdm_version_concept_id, vocabulary_version"
    assert select(f"SELECT {columns} FROM cdm_source") == [
        ("O'Test", date(2026, 2, 1), "CDM v5.4", 798878, "v9")
    ]
    reference_columns = "source_documentation_reference, cdm_etl_reference"
    assert select(f"SELECT {reference_columns} FROM cdm_source") == [
        ("handbook", "runbook")
    ]
    assert select("SELECT DISTINCT epoch(loaded_at) FROM etl_provenance") == [
        (LOADED_AT.timestamp(),)
    ]
    assert select("SELECT count(*) FROM concept_ancestor") == [(4,)]


def test_ids_are_independent_of_row_order_and_join_strategy(large_spark, cdm):
    deliveries = clinic.make_deliveries(
        large_spark, dict(reversed(INPUT_FILES.items()))
    )
    shuffled = Deliveries(
        deliveries.lines.repartition(7), deliveries.files.repartition(2)
    )
    ledger = Conversion.of(shuffled, clinic.vocabulary(large_spark)).ledger()
    assert_same_rows(ledger.provenance(), cdm["etl_provenance"].drop("loaded_at"))


def test_folder_and_landing_tables_yield_same_resources(spark, tmp_path):
    non_resource_files = {"notes.txt": "no records", "a/manifest.json": {}}
    folder = clinic.write_files(tmp_path / "in put", INPUT_FILES | non_resource_files)
    from_folder, from_tables = (
        parse_resources(read_resource_texts(deliveries)).drop("doc")
        for deliveries in (
            Deliveries.open(spark, folder),
            clinic.make_deliveries(spark, INPUT_FILES),
        )
    )
    assert_same_rows(from_folder, from_tables)


def test_source_file_ledger_includes_hidden_and_empty_files(spark, tmp_path):
    # The malformed line is synthetic test data.
    files = {
        "_late.ndjson": [
            patient("ann"),
            "",
            "{",
            resource("Claim", "c"),
            condition("orphan", who="nobody"),
        ],
        ".old/_in/+ %20.json": bundle(
            resource("Organization", "o"), resource("Organization", "o")
        ),
        "a/empty.ndjson": "",
        "a/_empty.json": "",
        "a/no-entries.json": bundle(),
        "a/facts.ndjson": [condition("plain")],
        "a/_SUCCESS": "",
    }
    assert collect_sorted(
        source_file_ledger(spark, clinic.write_files(tmp_path / "in + put%", files))
    ) == [
        (".old/_in/+ %20.json", 0, 2, 1, 0, 1, 0),
        ("_late.ndjson", 1, 3, 1, 1, 0, 1),
        ("a/_empty.json", 1, 0, 0, 0, 0, 0),
        ("a/empty.ndjson", 0, 0, 0, 0, 0, 0),
        ("a/facts.ndjson", 0, 1, 1, 0, 0, 0),
        ("a/no-entries.json", 0, 0, 0, 0, 0, 0),
    ]


def test_lists_all_files_when_directory_tree_needs_multiple_tasks(spark, tmp_path):
    files = {f"{n % 300}/{n}/x.json": {} for n in range(400)}
    listing = FolderTree(spark, clinic.write_files(tmp_path, files)).list_files()
    assert collect_sorted(listing, "file_path") == sorted(zip(files))


def test_hadoop_only_filesystem_includes_empty_files_and_raises_on_hidden_files(
    spark, tmp_path
):
    files = {
        "a/full.ndjson": ["", "{}"],
        "a/b/empty.json": "",
        "a/c.json": {},
        "a/_SUCCESS": "",
    }
    clinic.write_files(tmp_path, files)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.deliveries.link./in", tmp_path.as_uri()
    )
    deliveries = Deliveries.open(spark, "viewfs://deliveries/in/a")
    assert collect_sorted(deliveries.source_paths()) == [
        ("b/empty.json",),
        ("c.json",),
        ("full.ndjson",),
    ]
    assert collect_sorted(read_resource_texts(deliveries)) == [
        ("b/empty.json", 1, ""),
        ("c.json", 1, "{}"),
        ("full.ndjson", 2, "{}"),
    ]
    clinic.write_files(tmp_path, {"a/b/_late.json": {}})
    with pytest.raises(OSError, match="_late.json is hidden"):
        Deliveries.open(spark, "viewfs://deliveries/in/a")


def test_trailing_content_after_json_object_marks_line_malformed(spark):
    # These malformed suffixes are synthetic test data.
    suffixes = [
        " \r",
        ',"x":1',
        ',"x":{}',
        ",{}",
        "}",
        "]",
        "]}",
        '],"x":[1',
        "{}",
        " x",
        ',{"is_end_mark":true}',
    ]
    lines = [json.dumps(patient("a")) + suffix for suffix in suffixes]
    parsed = parse_resources(
        read_resource_texts(clinic.make_deliveries(spark, {"a.ndjson": lines}))
    )
    assert collect_sorted(parsed.where("NOT malformed"), "pos") == [(1,)]


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = ["" if n % 7 == 0 else f"line {n}\r" for n in range(1, 1500)]
    folder = clinic.write_files(tmp_path, {"big.ndjson": lines, "small.ndjson": ["x"]})
    actual = TextFiles.below(session, folder).lines()
    expected = [("big.ndjson", *numbered) for numbered in enumerate(lines, 1)] + [
        ("small.ndjson", 1, "x")
    ]
    assert collect_sorted(actual, "file_path", "line_no", "line_text") == expected


def test_skips_already_processed_files(spark, tmp_path):
    files = {
        "e1/a.ndjson": ["{}"],
        "e1/b.json": {},
        "e2 +/a.ndjson": ["{}", "{}"],
        "e2 +/b.json": {},
    }
    folder = clinic.write_files(tmp_path, files)

    def read_new_records(*processed_paths):
        deliveries = Deliveries.open(
            spark, folder, make_df(spark, "file_path string", zip(processed_paths))
        )
        return collect_sorted(read_resource_texts(deliveries), "file_path", "pos")

    assert read_new_records("e1/a.ndjson", "e1/b.json") == [
        ("e2 +/a.ndjson", 1),
        ("e2 +/a.ndjson", 2),
        ("e2 +/b.json", 1),
    ]
    assert read_new_records(*files) == []


def test_select_resources_matches_unicode_escaped_resource_type(spark):
    patients = select_resources(
        read_resource_texts(clinic.make_deliveries(spark, INPUT_FILES)), ["Patient"]
    )
    patient_ids = {
        resource_id for (resource_id,) in collect_sorted(patients, "resource_id")
    }
    assert patient_ids == {"ann", "twice", "undated", "impossible", "escaped", None}


def test_convert_passes_on_clean_data_and_rerun_without_vocabulary_overwrites_output(
    spark, cdm, tmp_path, capsys, caplog
):
    clean_files = {
        "ann.json": bundle(patient("ann"), encounter("visit"), condition("plain"))
    }
    output = str(tmp_path / "cdm")
    args = [
        "convert",
        "--source",
        clinic.write_files(tmp_path / "clean", clean_files),
        "--cdm",
        output,
    ]
    assert main([*args, "--vocabulary", cdm.folder], spark) == 0
    assert capsys.readouterr().out.endswith("PASS\n")

    invalid_files = {
        "bob.ndjson": [
            patient("bob"),
            condition("reversed", who="bob", abatementDateTime="2014-01-01"),
            condition("orphan"),
        ]
    }
    args[2] = clinic.write_files(tmp_path / "faulty", invalid_files)
    assert main([*args, "--vocabulary", str(tmp_path / "absent")], spark) == 1
    assert "no vocabulary" in caplog.text
    report = capsys.readouterr().out
    assert all(
        part in report
        for part in ("unknown_patient", "code_not_found", "unmapped rates", "FAIL")
    )

    client = DuckDbClient(output)
    conditions = client.run(
        "SELECT condition_concept_id, condition_source_value FROM condition_occurrence"
    )
    assert collect_sorted(conditions) == [(0, "disease")]
    assert collect_sorted(client.run("SELECT vocabulary_version FROM cdm_source")) == [
        ("unknown",)
    ]
    expected_counts = {
        "person": 1,
        "visit_occurrence": 0,
        "condition_era": 0,
        "vocabulary": 0,
    }
    assert {
        name: client.run(f"FROM {name}").num_rows for name in expected_counts
    } == expected_counts
