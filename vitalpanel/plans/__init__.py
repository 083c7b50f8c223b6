"""End-to-end jobs composed from the operators: curation, population, gold panel, models, alerts."""
