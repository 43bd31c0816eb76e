"""Expressions for FHIR coded values. Only the first coding of a CodeableConcept is used."""

from __future__ import annotations

from chartloom.functions.literals import translate
from chartloom.schemas.fhir import CODE_SYSTEMS


def first_code(codeable_concept: str) -> str:
    """Return the code of a CodeableConcept."""
    return f"get({codeable_concept}.coding, 0).code"


def first_system(codeable_concept: str) -> str:
    """Return the code system URI of a CodeableConcept."""
    return f"get({codeable_concept}.coding, 0).system"


def plain_system(system: str) -> str:
    """Normalize a code system URI by removing trailing slashes."""
    return f"if(endswith({system}, '/'), trim(TRAILING '/' FROM {system}), {system})"


def system_to_vocabulary(system: str) -> str:
    """Map a URI normalized by `plain_system` to its vocabulary; null if the URI is unknown."""
    return translate(system, CODE_SYSTEMS)
