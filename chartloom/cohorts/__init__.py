"""Cohort definition and generation: the persons who meet a study's criteria, with their entry and exit dates."""
