"""Analyses on CDM tables: characterisation, rates, risk screening, prediction and effect estimation."""
