"""Product analytics for mobile games on Spark.

Computes engagement, revenue, retention, progression, campaign and churn metrics from a nested
event log and install attribution reports.

``functions``  column expressions: key/value lookups, dates, monetary amounts, rates, strings
``operators``  reusable DataFrame transformations
``models``     statistical models: difficulty, churn risk, lifetime value, segments
``sources``    schemas, readers and writers
``plans``      end-to-end batch jobs
``streaming``  jobs that update tables incrementally as files arrive
``queries``    every result as a function of a SparkSession and a data directory
"""

__version__ = "0.1.0"
