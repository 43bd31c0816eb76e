"""Convert delivered FHIR resources to CDM rows.

`resources` parses the input and `records` flattens it. `entities`, `visits` and `facts` route each record to its
destination, `ledger` derives the CDM tables and audit trail from that routing, and `run` orchestrates the steps.
"""
