"""Standard concept ids that jobs reference directly."""

MALE = 8507
FEMALE = 8532

INPATIENT_VISIT = 9201
OUTPATIENT_VISIT = 9202
EMERGENCY_VISIT = 9203

# Type concepts, which record the provenance of a row.
EHR_RECORD = 32817
EHR_ADMINISTRATION = 32818
EHR_PRESCRIPTION = 32838
INFERRED_PERIOD = 32882

CDM_VERSION_5_4 = 798878

HYPERTENSION = 316866
TYPE_2_DIABETES = 201826
HYDROCHLOROTHIAZIDE = 974166
# The ingredient compared with hydrochlorothiazide in the hypertension study.
COMPARATOR_DRUG = 2285333
