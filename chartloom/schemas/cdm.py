"""Table schemas for the OMOP Common Data Model, version 5.4, plus the provenance table."""

from __future__ import annotations

from dataclasses import dataclass

# Columns in CDM 5.4 specification order. `*` marks a required column. The type is derived from the
# column name's suffix (see `_TYPE_BY_SUFFIX`) unless it is given explicitly after a colon.
_TABLE_SPECS = {
    "person": """
        *person_id *gender_concept_id *year_of_birth:int month_of_birth:int day_of_birth:int birth_datetime
        *race_concept_id *ethnicity_concept_id location_id provider_id care_site_id person_source_value
        gender_source_value gender_source_concept_id race_source_value race_source_concept_id
        ethnicity_source_value ethnicity_source_concept_id""",
    "observation_period": """
        *observation_period_id *person_id *observation_period_start_date *observation_period_end_date
        *period_type_concept_id""",
    "visit_occurrence": """
        *visit_occurrence_id *person_id *visit_concept_id *visit_start_date visit_start_datetime
        *visit_end_date visit_end_datetime *visit_type_concept_id provider_id care_site_id visit_source_value
        visit_source_concept_id admitted_from_concept_id admitted_from_source_value discharged_to_concept_id
        discharged_to_source_value preceding_visit_occurrence_id""",
    "visit_detail": """
        *visit_detail_id *person_id *visit_detail_concept_id *visit_detail_start_date
        visit_detail_start_datetime *visit_detail_end_date visit_detail_end_datetime
        *visit_detail_type_concept_id provider_id care_site_id visit_detail_source_value
        visit_detail_source_concept_id admitted_from_concept_id admitted_from_source_value
        discharged_to_source_value discharged_to_concept_id preceding_visit_detail_id parent_visit_detail_id
        *visit_occurrence_id""",
    "condition_occurrence": """
        *condition_occurrence_id *person_id *condition_concept_id *condition_start_date
        condition_start_datetime condition_end_date condition_end_datetime *condition_type_concept_id
        condition_status_concept_id stop_reason provider_id visit_occurrence_id visit_detail_id
        condition_source_value condition_source_concept_id condition_status_source_value""",
    "drug_exposure": """
        *drug_exposure_id *person_id *drug_concept_id *drug_exposure_start_date drug_exposure_start_datetime
        *drug_exposure_end_date drug_exposure_end_datetime verbatim_end_date *drug_type_concept_id stop_reason
        refills:int quantity:double days_supply:int sig route_concept_id lot_number provider_id
        visit_occurrence_id visit_detail_id drug_source_value drug_source_concept_id route_source_value
        dose_unit_source_value""",
    "procedure_occurrence": """
        *procedure_occurrence_id *person_id *procedure_concept_id *procedure_date procedure_datetime
        procedure_end_date procedure_end_datetime *procedure_type_concept_id modifier_concept_id quantity:int
        provider_id visit_occurrence_id visit_detail_id procedure_source_value procedure_source_concept_id
        modifier_source_value""",
    "device_exposure": """
        *device_exposure_id *person_id *device_concept_id *device_exposure_start_date
        device_exposure_start_datetime device_exposure_end_date device_exposure_end_datetime
        *device_type_concept_id unique_device_id:string production_id:string quantity:int provider_id
        visit_occurrence_id visit_detail_id device_source_value device_source_concept_id unit_concept_id
        unit_source_value unit_source_concept_id""",
    "measurement": """
        *measurement_id *person_id *measurement_concept_id *measurement_date measurement_datetime
        measurement_time *measurement_type_concept_id operator_concept_id value_as_number:double
        value_as_concept_id unit_concept_id range_low:double range_high:double provider_id visit_occurrence_id
        visit_detail_id measurement_source_value measurement_source_concept_id unit_source_value
        unit_source_concept_id value_source_value measurement_event_id meas_event_field_concept_id""",
    "observation": """
        *observation_id *person_id *observation_concept_id *observation_date observation_datetime
        *observation_type_concept_id value_as_number:double value_as_string value_as_concept_id
        qualifier_concept_id unit_concept_id provider_id visit_occurrence_id visit_detail_id
        observation_source_value observation_source_concept_id unit_source_value qualifier_source_value
        value_source_value observation_event_id obs_event_field_concept_id""",
    "death": """
        *person_id *death_date death_datetime death_type_concept_id cause_concept_id cause_source_value
        cause_source_concept_id""",
    "note": """
        *note_id *person_id *note_date note_datetime *note_type_concept_id *note_class_concept_id note_title
        note_text *encoding_concept_id *language_concept_id provider_id visit_occurrence_id visit_detail_id
        note_source_value note_event_id note_event_field_concept_id""",
    "note_nlp": """
        *note_nlp_id *note_id section_concept_id snippet offset *lexical_variant note_nlp_concept_id
        note_nlp_source_concept_id nlp_system *nlp_date nlp_datetime term_exists term_temporal
        term_modifiers""",
    "specimen": """
        *specimen_id *person_id *specimen_concept_id *specimen_type_concept_id *specimen_date
        specimen_datetime quantity:double unit_concept_id anatomic_site_concept_id disease_status_concept_id
        specimen_source_id:string specimen_source_value unit_source_value anatomic_site_source_value
        disease_status_source_value""",
    "fact_relationship": """
        *domain_concept_id_1 *fact_id_1 *domain_concept_id_2 *fact_id_2 *relationship_concept_id""",
    "location": """
        *location_id address_1 address_2 city state zip county location_source_value country_concept_id
        country_source_value latitude:double longitude:double""",
    "care_site": """
        *care_site_id care_site_name place_of_service_concept_id location_id care_site_source_value
        place_of_service_source_value""",
    "provider": """
        *provider_id provider_name npi dea specialty_concept_id care_site_id year_of_birth:int
        gender_concept_id provider_source_value specialty_source_value specialty_source_concept_id
        gender_source_value gender_source_concept_id""",
    "payer_plan_period": """
        *payer_plan_period_id *person_id *payer_plan_period_start_date *payer_plan_period_end_date
        payer_concept_id payer_source_value payer_source_concept_id plan_concept_id plan_source_value
        plan_source_concept_id sponsor_concept_id sponsor_source_value sponsor_source_concept_id
        family_source_value stop_reason_concept_id stop_reason_source_value stop_reason_source_concept_id""",
    "cost": """
        *cost_id *cost_event_id *cost_domain_id:string *cost_type_concept_id currency_concept_id
        total_charge:double total_cost:double total_paid:double paid_by_payer:double paid_by_patient:double
        paid_patient_copay:double paid_patient_coinsurance:double paid_patient_deductible:double
        paid_by_primary:double paid_ingredient_cost:double paid_dispensing_fee:double payer_plan_period_id
        amount_allowed:double revenue_code_concept_id revenue_code_source_value drg_concept_id
        drg_source_value""",
    "drug_era": """
        *drug_era_id *person_id *drug_concept_id *drug_era_start_date *drug_era_end_date
        drug_exposure_count:bigint gap_days:bigint""",
    "dose_era": """
        *dose_era_id *person_id *drug_concept_id *unit_concept_id *dose_value:double *dose_era_start_date
        *dose_era_end_date""",
    "condition_era": """
        *condition_era_id *person_id *condition_concept_id *condition_era_start_date *condition_era_end_date
        condition_occurrence_count:bigint""",
    "episode": """
        *episode_id *person_id *episode_concept_id *episode_start_date episode_start_datetime episode_end_date
        episode_end_datetime episode_parent_id episode_number:int *episode_object_concept_id
        *episode_type_concept_id episode_source_value episode_source_concept_id""",
    "episode_event": "*episode_id *event_id *episode_event_field_concept_id",
    "metadata": """
        *metadata_id *metadata_concept_id *metadata_type_concept_id *name value_as_string value_as_concept_id
        value_as_number:double metadata_date metadata_datetime""",
    "cdm_source": """
        *cdm_source_name *cdm_source_abbreviation *cdm_holder source_description
        source_documentation_reference cdm_etl_reference *source_release_date *cdm_release_date cdm_version
        *cdm_version_concept_id *vocabulary_version""",
    "source_to_concept_map": """
        *source_code *source_concept_id *source_vocabulary_id:string source_code_description
        *target_concept_id *target_vocabulary_id:string *valid_start_date *valid_end_date invalid_reason""",
    "drug_strength": """
        *drug_concept_id *ingredient_concept_id amount_value:double amount_unit_concept_id
        numerator_value:double numerator_unit_concept_id denominator_value:double denominator_unit_concept_id
        box_size:int *valid_start_date *valid_end_date invalid_reason""",
    "cohort": "*cohort_definition_id:int *subject_id *cohort_start_date *cohort_end_date",
    "cohort_definition": """
        *cohort_definition_id:int *cohort_definition_name cohort_definition_description
        *definition_type_concept_id cohort_definition_syntax *subject_concept_id cohort_initiation_date""",
    "etl_provenance": """
        *cdm_table *cdm_pk:bigint *source_file *source_resource *source_id:string loaded_at:timestamp""",
}

_TYPE_BY_SUFFIX = {
    "_datetime": "timestamp_ntz",
    "_date": "date",
    "_id": "bigint",
    "_id_1": "bigint",
    "_id_2": "bigint",
}


@dataclass(frozen=True)
class Field:
    """A column of a CDM table."""

    name: str
    type: str
    required: bool


def _parse_field(entry: str) -> Field:
    name, _, explicit_type = entry.removeprefix("*").partition(":")
    default_type = next(
        (dtype for suffix, dtype in _TYPE_BY_SUFFIX.items() if name.endswith(suffix)),
        "string",
    )
    return Field(name, explicit_type or default_type, required=entry.startswith("*"))


CDM_FIELDS = {
    table: tuple(map(_parse_field, spec.split()))
    for table, spec in _TABLE_SPECS.items()
}
CDM_COLUMNS = {
    table: {field.name: field.type for field in fields}
    for table, fields in CDM_FIELDS.items()
}


@dataclass(frozen=True)
class EventTable:
    """A clinical event table and its names for the columns common to all event tables."""

    name: str
    domain: str
    start: str
    end: str | None

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def concept(self) -> str:
        return f"{self.domain.lower()}_concept_id"

    @property
    def type_concept(self) -> str:
        return f"{self.domain.lower()}_type_concept_id"

    @property
    def source_value(self) -> str:
        return f"{self.domain.lower()}_source_value"

    @property
    def source_concept(self) -> str:
        return f"{self.domain.lower()}_source_concept_id"

    @property
    def dates(self) -> tuple[str, ...]:
        return (self.start, self.end) if self.end else (self.start,)


VISIT = EventTable("visit_occurrence", "Visit", "visit_start_date", "visit_end_date")
CONDITION = EventTable(
    "condition_occurrence", "Condition", "condition_start_date", "condition_end_date"
)
MEASUREMENT = EventTable("measurement", "Measurement", "measurement_date", None)
OBSERVATION = EventTable("observation", "Observation", "observation_date", None)
DRUG = EventTable(
    "drug_exposure", "Drug", "drug_exposure_start_date", "drug_exposure_end_date"
)
PROCEDURE = EventTable(
    "procedure_occurrence", "Procedure", "procedure_date", "procedure_end_date"
)
DEVICE = EventTable(
    "device_exposure",
    "Device",
    "device_exposure_start_date",
    "device_exposure_end_date",
)

FACT_TABLES = (CONDITION, MEASUREMENT, OBSERVATION, DRUG, PROCEDURE, DEVICE)
EVENT_TABLES = (VISIT, *FACT_TABLES)

# Event tables present in every research extract, even a minimal one.
CORE_EVENT_TABLES = (VISIT, CONDITION, DRUG, MEASUREMENT)
