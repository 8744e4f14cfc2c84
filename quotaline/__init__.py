"""quotaline: sales-operations reporting on Spark.

Loads and cleanses rep activity, deal, quota, forecast, commission and
sponsorship feeds; reconciles them and logs every rejected or unmatched row;
computes rep KPIs, rankings, trends, quota attainment, deal cohorts, pipeline
health, forecast variance and commissions as composable DataFrame functions;
and gates each weekly or monthly set of reports on data-quality checks.

Every operator is a pure ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and plans partial aggregation before each shuffle.
"""

__version__ = "0.1.0"
