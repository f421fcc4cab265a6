"""Exchange of the staff export with a partner system, as files in that system's dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecheck.plans.employee_suite import EMPLOYEES
from tablecheck.session import scratch_path
from tablecheck.sources.delimited import FileFormat, read_delimited, write_delimited
from tablecheck.sources.tables import load_table

PARTNER = FileFormat(delimiter=";", quote="'", escape="\\", encoding="UTF-16", header=False)


def partner_file_exchange(spark: SparkSession, data_dir: str, form: FileFormat = PARTNER) -> DataFrame:
    """Write the staff export as the partner's files and return the rows read back from them: equal to the
    source, except that empty strings have become null."""
    staff, path = load_table(spark, data_dir, EMPLOYEES), scratch_path(spark, "partner_files")
    write_delimited(staff, path, form)
    return read_delimited(spark, path, staff.schema, form)


PARTNER_FILE_EXCHANGE_SQL = """
SELECT EMP_ID, nullif(FIRST_NAME, ''), nullif(LAST_NAME, ''), nullif(ADDRESS, ''), nullif(CITY, ''), nullif(STATE, ''), nullif(COUNTRY, ''),
       DEPT_ID, SALARY, HIRE_DATE, nullif(EMAIL, ''), UPDATED_AT FROM employees"""
