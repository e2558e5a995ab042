"""featurelake: turn messy tabular snapshots into machine-learning feature tables on Spark.

Sub-packages:

* ``functions``  - scalar column expressions (parsing, cleaning, features)
* ``operators``  - DataFrame operators (dedup, fills, roll-ups, joins,
  quantiles, vocabularies)
* ``sources``    - declared schemas, CSV and Parquet I/O, storage locations
* ``plans``      - the lending feature store (bronze, silver, gold), reports
  and named queries
* ``streaming``  - incremental versions of the ledger roll-ups, the
  clickstream landing and the silver and gold layers
"""

__version__ = "0.1.0"
