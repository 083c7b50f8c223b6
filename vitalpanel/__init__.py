"""vitalpanel: monthly health-registry panels on Spark.

Curates raw monthly registry snapshots (staff assignments, facilities, services),
repairs and resamples yearly city population to months, builds the gold density
panel (public-sector physicians per 1,000 residents by city, specialty and month),
profiles it, and fits time-aware models that forecast each series and flag when it
will fall below a shortage threshold.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__all__ = ["session", "schemas"]
