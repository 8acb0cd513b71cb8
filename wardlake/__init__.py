"""A hospital-quality data warehouse built on Apache Spark.

``functions``  scalar and aggregate expressions
``operators``  domain-agnostic distributed operators
``sources``    input tables, the paginated source API, CSV files and the published warehouse
``plans``      batch jobs: loading, the query service, reports, audits, insights and monitoring
``streaming``  incremental jobs
"""

__version__ = "0.1.0"
