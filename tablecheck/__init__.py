"""tablecheck: validate large tables with Spark.

Rules are boolean Columns; all rules over a table run in one projection, and
every result (alerts, failing rows, counts, samples, reports) is a lazy
DataFrame that never has to fit on the driver.
"""

from tablecheck.operators.alerts import alerts, failed_checks, failing_rows, union_alerts
from tablecheck.operators.numbering import number_by_key, number_by_position, number_rows
from tablecheck.operators.rules import Rule
from tablecheck.sources.tables import load_table

__all__ = [
    "Rule",
    "alerts",
    "failed_checks",
    "failing_rows",
    "load_table",
    "number_by_key",
    "number_by_position",
    "number_rows",
    "union_alerts",
]
