"""Builders for small CDM test tables. Dates are day offsets from `support.BASE_DATE`; all rows are synthetic."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from chartloom.schemas.cdm import CORE_EVENT_TABLES, EventTable
from chartloom.schemas.concepts import EHR_RECORD, FEMALE
from chartloom.sources.database import DECLARED_COLUMNS, Database
from tests.support import day

Row = tuple[str, dict]

_REQUIRED_TABLES = (
    "person",
    "observation_period",
    "concept",
    "concept_relationship",
    "concept_ancestor",
    *(table.name for table in CORE_EVENT_TABLES),
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def person(person_id: int, birth_year: int | None = 1970, **columns) -> Row:
    defaults = {
        "gender_concept_id": FEMALE,
        "race_concept_id": 0,
        "ethnicity_concept_id": 0,
    }
    return "person", {
        "person_id": person_id,
        "year_of_birth": birth_year,
        **defaults,
        **columns,
    }


def period(person_id: int, start: int, end: int, **columns) -> Row:
    dates = {
        "observation_period_start_date": day(start),
        "observation_period_end_date": day(end),
    }
    return "observation_period", {
        "person_id": person_id,
        "period_type_concept_id": EHR_RECORD,
        **dates,
        **columns,
    }


def make_event(
    table: EventTable,
    person_id: int,
    concept_id: int,
    start: int,
    end: int | None = None,
    **columns,
) -> Row:
    values = {
        table.concept: concept_id,
        table.start: day(start),
        table.end: day(end),
        table.type_concept: EHR_RECORD,
    }
    return table.name, {"person_id": person_id, **values, **columns}


def concept(
    concept_id: int, domain: str = "Condition", standard: str | None = "S", **columns
) -> Row:
    defaults = {"concept_class_id": "Ingredient" if domain == "Drug" else "Other"}
    return "concept", {
        "concept_id": concept_id,
        "domain_id": domain,
        "standard_concept": standard,
        **defaults,
        **columns,
    }


def below(ancestor_id: int, descendant_id: int) -> Row:
    return "concept_ancestor", {
        "ancestor_concept_id": ancestor_id,
        "descendant_concept_id": descendant_id,
    }


def make_database(
    spark: SparkSession, output_dir: Path, rows: Iterable[Row]
) -> Database:
    """Write the rows to Parquet tables. A missing ID defaults to the row's 1-based position in its table."""
    tables = defaultdict(list, {name: [] for name in _REQUIRED_TABLES})
    for name, row in rows:
        tables[name].append({f"{name}_id": len(tables[name]) + 1, **row})
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table_rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in DECLARED_COLUMNS[name].items()
            }
        )
        pq.write_table(
            pa.Table.from_pylist(table_rows, schema), output_dir / f"{name}.parquet"
        )
    return Database(spark, output_dir)
