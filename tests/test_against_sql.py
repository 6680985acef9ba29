"""Each job against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from paydecl.functions.periods import DEFAULT_PERIOD
from paydecl.operators import extract as X
from paydecl.operators import leaves as L
from paydecl.operators import measures as M
from paydecl.operators.caps import EXEMPT_EMPLOYEES_SQL
from paydecl.plans import declarations as D
from paydecl.plans import jobs as J

from helpers import duck, rows_of

CASES = [
    (J.employee_identity, X.EMPLOYEE_IDENTITY_SQL),
    (J.pension_regime, X.PENSION_REGIME_SQL),
    (J.dependant_counts, X.DEPENDANT_COUNTS_SQL),
    (J.employee_master, X.EMPLOYEE_MASTER_SQL),
    (J.active_employees, X.ACTIVE_EMPLOYEES_SQL),
    (J.period_pay_lines, X.PERIOD_PAY_LINES_SQL),
    (J.concept_tag_sets, X.CONCEPT_TAG_SETS_SQL),
    (J.line_tag_rows, X.LINE_TAG_ROWS_SQL),
    (J.latest_other_job, X.LATEST_OTHER_JOB_SQL),
    (J.declaration_flat, D.DECLARATION_FLAT_SQL),
    (J.exempt_employees, EXEMPT_EMPLOYEES_SQL),
    (J.paid_leaves, L.PAID_LEAVES_SQL),
    (J.blocked_positions, L.BLOCKED_POSITIONS_SQL),
    (J.positions_without_leave, L.POSITIONS_WITHOUT_LEAVE_SQL),
    (J.position_limits, L.POSITION_LIMITS_SQL),
    (J.period_calendar, J.PERIOD_CALENDAR_SQL),
    (J.measures_by_tag, M.MEASURES_BY_TAG_SQL),
    (J.sac_by_staff_class, M.SAC_BY_STAFF_CLASS_SQL),
    (J.researcher_measures, M.RESEARCHER_MEASURES_SQL),
    (J.life_insurance_flag, M.LIFE_INSURANCE_FLAG_SQL),
    (J.line_class_by_code, M.LINE_CLASS_BY_CODE_SQL),
    (J.measures_by_code, M.MEASURES_BY_CODE_SQL),
    (J.activity_type, J.ACTIVITY_TYPE_SQL),
    (J.family_allowance, J.FAMILY_ALLOWANCE_SQL),
    (J.employee_line_totals, M.EMPLOYEE_LINE_TOTALS_SQL),
    (J.retro_totals, M.RETRO_TOTALS_SQL),
    (J.researcher_cohort, M.RESEARCHER_COHORT_SQL),
    (J.extraction_profile, J.EXTRACTION_PROFILE_SQL),
    (J.code_distributions, J.CODE_DISTRIBUTIONS_SQL),
    (J.source_period_profile, J.SOURCE_PERIOD_PROFILE_SQL),
    (J.period_coverage, J.PERIOD_COVERAGE_SQL),
    (J.latest_usable_period, J.LATEST_USABLE_PERIOD_SQL),
    (J.top_concepts, J.TOP_CONCEPTS_SQL),
    (J.top_employees, J.TOP_EMPLOYEES_SQL),
    (J.top_tags, J.TOP_TAGS_SQL),
    (J.key_integrity, J.KEY_INTEGRITY_SQL),
    (J.status_slots, J.STATUS_SLOTS_SQL),
    (J.control_totals, J.CONTROL_TOTALS_SQL),
    (J.approval_stats, J.APPROVAL_STATS_SQL),
    (J.cap_impact, J.CAP_IMPACT_SQL),
    (J.business_rule_audit, J.BUSINESS_RULE_AUDIT_SQL),
    (J.run_summary, J.RUN_SUMMARY_SQL),
    (J.declaration_period_stats, J.DECLARATION_PERIOD_STATS_SQL),
    (J.table_constraints, J.TABLE_CONSTRAINTS_SQL),
    (J.declaration_period_inventory, J.DECLARATION_PERIOD_INVENTORY_SQL),
    (J.first_employees, J.FIRST_EMPLOYEES_SQL),
    (J.settings_pivot, J.SETTINGS_PIVOT_SQL),
    (J.json_records_export, J.JSON_RECORDS_SQL),
    (J.csv_employee_export, J.CSV_EMPLOYEE_SQL),
    (J.classify_by_tag, J.CLASSIFY_BY_TAG_SQL),
    (J.parse_tags, J.PARSE_TAGS_SQL),
    (J.valid_key_filter, J.VALID_KEY_FILTER_SQL),
    (J.spouse_flag, J.SPOUSE_FLAG_SQL),
    (J.status_slots_retro, J.STATUS_SLOTS_RETRO_SQL),
    (J.clamp_intervals, J.CLAMP_INTERVALS_SQL),
    (J.employee_paid_leaves, J.EMPLOYEE_PAID_LEAVES_SQL),
    (J.position_paid_leaves, J.POSITION_PAID_LEAVES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    got = rows_of(job(spark, base).collect())
    want = rows_of(duck(base).execute(J.render_sql(sql, DEFAULT_PERIOD)).fetchall())
    assert got == want
