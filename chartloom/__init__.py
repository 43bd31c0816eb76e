"""Convert FHIR R4 health records to OMOP CDM 5.4 tables and analyse them with Spark."""

__version__ = "0.1.0"
