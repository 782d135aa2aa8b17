"""strata: a layered sales warehouse on Spark.

Six raw extracts from a CRM and an ERP system are loaded into a raw layer
(bronze), cleansed into a conformed layer (silver) and published as a star
of two dimensions and one fact (gold).  Quality checks, reconciliation and
sales analytics run on top of those layers.  Every step is a DataFrame or
SQL plan, so Catalyst prunes, pushes down and picks join strategies.
"""

__all__ = ["AS_OF_DEFAULT"]

import datetime as _dt

# As-of date of the registered reports and checks: birth dates after it are
# blanked, and recency and ages are measured to it.
AS_OF_DEFAULT = _dt.date(2025, 1, 1)
