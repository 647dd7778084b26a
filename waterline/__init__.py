"""waterline: smart water-meter analytics on Spark.

Cumulative register readings from two head-end feeds become hourly and daily
consumption rows, enriched with the device and customer valid on the run date.
On top of those tables the library projects usage to the end of the billing
period, raises leak and high-usage alerts, delivers them with an audit trail,
and reports on data quality, all as DataFrame plans that Catalyst optimises.
"""

__version__ = "0.1.0"
