import pytest

from tests.compare import assert_matches_sql
from txwatch.plans import audit, silver


@pytest.mark.parametrize("module, job, sql, key", [
    (audit, "duplicate_transaction_report", "DUPLICATE_REPORT_SQL", ["transaction_id"]),
    (audit, "malformed_landed_lines", "MALFORMED_LINES_SQL", ["file_path", "line_no"]),
    (audit, "json_field_inventory", "JSON_FIELD_INVENTORY_SQL", ["field", "kind"]),
    (audit, "landed_rows_per_file", "LANDED_ROWS_PER_FILE_SQL", ["source_file"]),
    (silver, "late_arrival_report", "LATE_ARRIVAL_SQL", ["load_date"]),
])
def test_audit_jobs_match_reference_sql(spark, sf_medium, module, job, sql, key):
    assert_matches_sql(getattr(module, job)(spark, sf_medium), getattr(module, sql), sf_medium, key=key)
