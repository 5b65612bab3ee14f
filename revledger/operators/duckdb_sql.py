"""DuckDB statements that state exactly what each job returns, over the raw
tables registered as views named ``billing_events``, ``account_snapshot``
and ``billing_csv_lines``. They are an independent second implementation
used to test the Spark jobs.

Ratios are rounded half away from zero with integer arithmetic on cents and
counts, since DuckDB divides decimals in floating point.
"""

from __future__ import annotations


def _ratio(num: str, den: str, k: int, precision: int = 20) -> str:
    """num / den (integers, same unit) rounded half away from zero to k places."""
    unit = "1" if k == 0 else "0." + "0" * (k - 1) + "1"
    return (
        f"CAST(CASE WHEN ({den}) = 0 OR ({den}) IS NULL OR ({num}) IS NULL THEN NULL "
        f"ELSE CAST(sign({num}) * sign({den}) * ((2 * abs({num}) * {10 ** k} + abs({den})) // (2 * abs({den}))) "
        f"AS DECIMAL(38,0)) * {unit} END AS DECIMAL({precision},{k}))"
    )


def _cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def pct_sql(a: str, b: str, k: int, money: bool = False) -> str:
    """100 * a / b rounded half away from zero to k places; NULL when b is 0 or NULL."""
    if money:
        a, b = _cents(a), _cents(b)
    return _ratio(f"CAST(({a}) AS HUGEINT) * 100", f"CAST(({b}) AS HUGEINT)", k, 10)


def mean_sql(total: str, count: str, k: int, money: bool = True, precision: int = 20) -> str:
    """Exact mean from a sum and a count, rounded half away from zero."""
    num = _cents(total) if money else f"CAST(({total}) AS HUGEINT)"
    den = f"CAST(({count}) AS HUGEINT) * 100" if money else f"CAST(({count}) AS HUGEINT)"
    return _ratio(num, den, k, precision)


def whole_months_sql(a: str, b: str) -> str:
    return (
        f"((year({b}) * 12 + month({b})) - (year({a}) * 12 + month({a})) "
        f"- CASE WHEN day({b}) < day({a}) THEN 1 ELSE 0 END)"
    )


def month_of(d: str) -> str:
    return f"CAST(date_trunc('month', {d}) AS DATE)"


EVENT_COLS = "subscription_id, customer_id, customer_name, plan_name, mrr_amount, previous_mrr, status, start_date, end_date"
LEDGER_COLS = EVENT_COLS + ", event_month, mrr_type, mrr_delta, data_source"

_BILLING_VALID = (
    "customer_id IS NOT NULL AND mrr_amount IS NOT NULL AND status IS NOT NULL AND start_date IS NOT NULL "
    "AND coalesce(length(subscription_id), 0) <= 50 AND coalesce(length(customer_id), 0) <= 50 "
    "AND coalesce(length(customer_name), 0) <= 100 AND coalesce(length(plan_name), 0) <= 50 "
    "AND coalesce(length(status), 0) <= 20"
)

_SNAPSHOT_WIDTHS = {
    "customer_id": 50,
    "gender": 10,
    "partner": 5,
    "dependents": 5,
    "phone_service": 5,
    "multiple_lines": 20,
    "internet_service": 20,
    "online_security": 20,
    "online_backup": 20,
    "device_protection": 20,
    "tech_support": 20,
    "streaming_tv": 20,
    "streaming_movies": 20,
    "contract": 20,
    "paperless_billing": 5,
    "payment_method": 40,
    "total_charges": 20,
    "churn": 5,
}
_SNAPSHOT_VALID = "customer_id IS NOT NULL AND " + " AND ".join(
    f"coalesce(length({c}), 0) <= {n}" for c, n in _SNAPSHOT_WIDTHS.items()
)

# E: one current valid row per event id; S: one valid row per customer id;
# L: the ledger. Every statement below starts from these.
BASE_CTES = f"""
WITH bv AS (
  SELECT DISTINCT {EVENT_COLS}, ingested_at FROM billing_events WHERE {_BILLING_VALID}
), bm AS (
  SELECT subscription_id, max(ingested_at) AS mx FROM bv GROUP BY subscription_id
), bw AS (
  SELECT bv.* FROM bv JOIN bm ON bv.subscription_id = bm.subscription_id AND bv.ingested_at = bm.mx
), e AS (
  SELECT * FROM bw WHERE subscription_id IN (SELECT subscription_id FROM bw GROUP BY subscription_id HAVING count(*) = 1)
), sv AS (
  SELECT DISTINCT * FROM account_snapshot WHERE {_SNAPSHOT_VALID}
), sm AS (
  SELECT customer_id, max(coalesce(tenure, -1099511627776)) AS mx FROM sv GROUP BY customer_id
), sw AS (
  SELECT sv.* FROM sv JOIN sm ON sv.customer_id = sm.customer_id AND coalesce(sv.tenure, -1099511627776) = sm.mx
), s AS (
  SELECT * FROM sw WHERE customer_id IN (SELECT customer_id FROM sw GROUP BY customer_id HAVING count(*) = 1)
), c AS (
  SELECT {EVENT_COLS}, {month_of('start_date')} AS event_month,
    CASE WHEN lower(trim(status)) = 'reactivation' THEN 'reactivation'
         WHEN lower(trim(status)) = 'cancelled' THEN 'churn'
         WHEN lower(trim(status)) = 'active' AND previous_mrr IS NULL THEN 'new'
         WHEN lower(trim(status)) = 'active' AND mrr_amount > previous_mrr THEN 'expansion'
         WHEN lower(trim(status)) = 'active' AND mrr_amount < previous_mrr THEN 'contraction'
         ELSE 'unchanged' END AS mrr_type,
    CAST(CASE WHEN lower(trim(status)) = 'reactivation' THEN mrr_amount
         WHEN lower(trim(status)) = 'cancelled' THEN -previous_mrr
         WHEN lower(trim(status)) = 'active' AND previous_mrr IS NULL THEN mrr_amount
         WHEN lower(trim(status)) = 'active' AND mrr_amount <> previous_mrr THEN mrr_amount - previous_mrr
         ELSE 0 END AS DECIMAL(10,2)) AS mrr_delta,
    'stripe' AS data_source
  FROM e
  WHERE NOT coalesce(lower(trim(status)) = 'active' AND previous_mrr IS NOT NULL AND mrr_amount = previous_mrr, false)
), splan AS (
  SELECT *, trim(customer_id) AS tid,
    CASE lower(trim(contract)) WHEN 'month-to-month' THEN 'starter' WHEN 'one year' THEN 'pro'
         WHEN 'two year' THEN 'enterprise' ELSE 'starter' END AS tplan
  FROM s WHERE monthly_charges > 0
), sig AS (
  SELECT 't_' || tid || '_m001' AS subscription_id, 'tel_' || tid AS customer_id, 'Telco_' || tid AS customer_name,
    tplan AS plan_name, CAST(monthly_charges AS DECIMAL(10,2)) AS mrr_amount, CAST(NULL AS DECIMAL(10,2)) AS previous_mrr,
    'active' AS status, DATE '2019-01-01' AS start_date, CAST(NULL AS DATE) AS end_date, DATE '2019-01-01' AS event_month,
    'new' AS mrr_type, CAST(monthly_charges AS DECIMAL(10,2)) AS mrr_delta, 'telco' AS data_source
  FROM splan
), chu AS (
  SELECT 't_' || tid || '_churn' AS subscription_id, 'tel_' || tid AS customer_id, 'Telco_' || tid AS customer_name,
    tplan AS plan_name, CAST(monthly_charges AS DECIMAL(10,2)) AS mrr_amount, CAST(monthly_charges AS DECIMAL(10,2)) AS previous_mrr,
    'cancelled' AS status, CAST(DATE '2019-01-01' + to_months(tenure) AS DATE) AS start_date,
    CAST(DATE '2019-01-01' + to_months(tenure) AS DATE) AS end_date,
    {month_of("CAST(DATE '2019-01-01' + to_months(tenure) AS DATE)")} AS event_month,
    'churn' AS mrr_type, CAST(-monthly_charges AS DECIMAL(10,2)) AS mrr_delta, 'telco' AS data_source
  FROM splan WHERE lower(trim(churn)) = 'yes' AND tenure IS NOT NULL
), st AS (
  SELECT * FROM sig UNION ALL SELECT * FROM chu
), l AS (
  SELECT {LEDGER_COLS} FROM c UNION ALL SELECT {LEDGER_COLS} FROM st
)"""

_MOVEMENT_TYPES = [
    ("new_mrr", "new"),
    ("expansion_mrr", "expansion"),
    ("reactivation_mrr", "reactivation"),
    ("contraction_mrr", "contraction"),
    ("churned_mrr", "churn"),
]

_MONTHLY_CTE = (
    ", mm AS (SELECT event_month, "
    + ", ".join(
        f"CAST(sum(CASE WHEN mrr_type = '{t}' THEN mrr_delta ELSE 0 END) AS DECIMAL(20,2)) AS {n}"
        for n, t in _MOVEMENT_TYPES
    )
    + ", CAST(sum(mrr_delta) AS DECIMAL(20,2)) AS net_new_mrr"
    + ", count(DISTINCT CASE WHEN mrr_type = 'new' THEN customer_id END) AS new_customers"
    + ", count(DISTINCT CASE WHEN mrr_type = 'churn' THEN customer_id END) AS churned_customers"
    + " FROM l GROUP BY event_month)"
    + ", wf AS (SELECT *, CAST(sum(net_new_mrr) OVER (ORDER BY event_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS cumulative_mrr,"
    + " sum(new_customers) OVER (ORDER BY event_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_new FROM mm)"
)

_MOVES = "new_mrr, expansion_mrr, reactivation_mrr, contraction_mrr, churned_mrr"

CLASSIFY_BILLING_EVENTS_SQL = BASE_CTES + f" SELECT {LEDGER_COLS} FROM c"
SNAPSHOT_SIGNUPS_SQL = BASE_CTES + f" SELECT {LEDGER_COLS} FROM sig"
SNAPSHOT_CHURNS_SQL = BASE_CTES + f" SELECT {LEDGER_COLS} FROM chu"
STAGE_SNAPSHOT_EVENTS_SQL = BASE_CTES + f" SELECT {LEDGER_COLS} FROM st"
BUILD_REVENUE_LEDGER_SQL = BASE_CTES + f" SELECT {LEDGER_COLS} FROM l"
INGEST_BILLING_EVENTS_SQL = BASE_CTES + f" SELECT {EVENT_COLS}, ingested_at FROM e"
INGEST_CUSTOMER_SNAPSHOT_SQL = BASE_CTES + " SELECT * FROM s"
STAGING_COUNTS_SQL = BASE_CTES + " SELECT mrr_type, count(*) AS total FROM st GROUP BY mrr_type"

MONTHLY_MOVEMENTS_SQL = (
    BASE_CTES + _MONTHLY_CTE + f" SELECT event_month, {_MOVES}, net_new_mrr, new_customers, churned_customers FROM mm"
)
MRR_WATERFALL_SQL = (
    BASE_CTES
    + _MONTHLY_CTE
    + f" SELECT event_month, {_MOVES}, net_new_mrr, cumulative_mrr, new_customers, churned_customers, "
    + pct_sql("churned_customers", "earlier_new", 2)
    + " AS logo_churn_pct FROM wf"
)
EXECUTIVE_SUMMARY_SQL = (
    BASE_CTES
    + _MONTHLY_CTE
    + ", ex AS (SELECT *, lag(cumulative_mrr) OVER (ORDER BY event_month) AS opening FROM wf)"
    + f" SELECT event_month, {_MOVES}, net_new_mrr, cumulative_mrr, CAST(cumulative_mrr * 12 AS DECIMAL(20,2)) AS arr_run_rate,"
    + " new_customers, churned_customers, "
    + pct_sql("net_new_mrr", "opening", 1, money=True)
    + " AS mrr_growth_pct, "
    + pct_sql("expansion_mrr", "opening", 1, money=True)
    + " AS expansion_rate_pct FROM ex"
)
_STARTING = ", rr AS (SELECT *, lag(cumulative_mrr) OVER (ORDER BY event_month) AS starting_mrr FROM wf)"
NET_REVENUE_RETENTION_SQL = (
    BASE_CTES
    + _MONTHLY_CTE
    + _STARTING
    + " SELECT event_month, starting_mrr, expansion_mrr, contraction_mrr, churned_mrr AS churn_mrr, "
    + pct_sql("starting_mrr + expansion_mrr + contraction_mrr + churned_mrr", "starting_mrr", 1, money=True)
    + " AS nrr_pct FROM rr WHERE starting_mrr IS NOT NULL"
)
GROSS_REVENUE_RETENTION_SQL = (
    BASE_CTES
    + _MONTHLY_CTE
    + _STARTING
    + " SELECT event_month, starting_mrr, contraction_mrr, churned_mrr AS churn_mrr, "
    + pct_sql("starting_mrr + contraction_mrr + churned_mrr", "starting_mrr", 1, money=True)
    + " AS grr_pct FROM rr WHERE starting_mrr IS NOT NULL"
)
SAAS_QUICK_RATIO_SQL = (
    BASE_CTES
    + _MONTHLY_CTE
    + ", qr AS (SELECT event_month, CAST(coalesce(new_mrr,0) + coalesce(expansion_mrr,0) + coalesce(reactivation_mrr,0) AS DECIMAL(20,2)) AS gained_mrr,"
    + " CAST(-(coalesce(contraction_mrr,0) + coalesce(churned_mrr,0)) AS DECIMAL(20,2)) AS lost_mrr FROM mm)"
    + " SELECT event_month, gained_mrr, lost_mrr, "
    + _ratio(_cents("gained_mrr"), _cents("lost_mrr"), 2)
    + " AS quick_ratio FROM qr"
)
EXPANSION_SHARE_BY_YEAR_SQL = (
    BASE_CTES
    + ", y AS (SELECT CAST(year(event_month) AS INTEGER) AS year,"
    + " CAST(coalesce(sum(CASE WHEN mrr_type = 'new' THEN mrr_delta END), 0) AS DECIMAL(20,2)) AS new_mrr,"
    + " CAST(coalesce(sum(CASE WHEN mrr_type = 'expansion' THEN mrr_delta END), 0) AS DECIMAL(20,2)) AS expansion_mrr,"
    + " CAST(coalesce(sum(CASE WHEN mrr_type = 'reactivation' THEN mrr_delta END), 0) AS DECIMAL(20,2)) AS reactivation_mrr"
    + " FROM l GROUP BY 1)"
    + " SELECT year, new_mrr, expansion_mrr, reactivation_mrr, "
    + pct_sql("expansion_mrr", "new_mrr + expansion_mrr + reactivation_mrr", 1, money=True)
    + " AS expansion_share_pct FROM y"
)
ANNUAL_ARR_BRIDGE_SQL = (
    BASE_CTES
    + _MONTHLY_CTE
    + ", yr AS (SELECT CAST(year(event_month) AS INTEGER) AS year, "
    + ", ".join(f"sum({n}) AS {n}" for n, _ in _MOVEMENT_TYPES)
    + ", arg_max(cumulative_mrr, event_month) AS closing FROM wf GROUP BY 1)"
    + " SELECT year, CAST(coalesce(lag(closing) OVER (ORDER BY year), 0) * 12 AS DECIMAL(20,2)) AS opening_arr, "
    + ", ".join(f"CAST({n} * 12 AS DECIMAL(20,2)) AS {n.replace('_mrr', '_arr')}" for n, _ in _MOVEMENT_TYPES)
    + ", CAST(closing * 12 AS DECIMAL(20,2)) AS closing_arr FROM yr"
)
MRR_WATERFALL_DENSE_SQL = (
    BASE_CTES
    + _MONTHLY_CTE
    + ", cal AS (SELECT CAST(unnest(generate_series(min(event_month), max(event_month), INTERVAL 1 MONTH)) AS DATE) AS event_month FROM l)"
    + ", dn AS (SELECT cal.event_month, "
    + ", ".join(
        f"CASE WHEN mm.event_month IS NULL THEN CAST(0 AS DECIMAL(20,2)) ELSE mm.{n} END AS {n}"
        for n in [n for n, _ in _MOVEMENT_TYPES] + ["net_new_mrr"]
    )
    + ", coalesce(mm.new_customers, 0) AS new_customers, coalesce(mm.churned_customers, 0) AS churned_customers"
    + " FROM cal LEFT JOIN mm ON cal.event_month = mm.event_month)"
    + ", dw AS (SELECT *, CAST(sum(net_new_mrr) OVER (ORDER BY event_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(20,2)) AS cumulative_mrr,"
    + " sum(new_customers) OVER (ORDER BY event_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier_new FROM dn)"
    + f" SELECT event_month, {_MOVES}, net_new_mrr, cumulative_mrr, new_customers, churned_customers, "
    + pct_sql("churned_customers", "earlier_new", 2)
    + " AS logo_churn_pct FROM dw"
)
OPEN_MRR_SQL = (
    BASE_CTES
    + " SELECT CAST(sum(mrr_amount) AS DECIMAL(20,2)) AS total_mrr FROM l"
    + " WHERE lower(trim(status)) IN ('active', 'reactivation') AND end_date IS NULL"
)
_TRAILING = (
    ", last6 AS (SELECT net_new_mrr FROM mm ORDER BY event_month DESC LIMIT 6)"
    + ", tg AS (SELECT "
    + mean_sql("sum(net_new_mrr)", "count(net_new_mrr)", 2)
    + " AS avg_monthly_growth FROM last6)"
)
TRAILING_GROWTH_SQL = BASE_CTES + _MONTHLY_CTE + _TRAILING + " SELECT avg_monthly_growth FROM tg"
ARR_FORECAST_SQL = (
    BASE_CTES
    + _MONTHLY_CTE
    + _TRAILING
    + ", om AS (SELECT CAST(sum(mrr_amount) AS DECIMAL(20,2)) AS c FROM l WHERE lower(trim(status)) IN ('active', 'reactivation') AND end_date IS NULL)"
    + " SELECT c AS current_mrr, CAST(12 * c AS DECIMAL(20,2)) AS current_arr, avg_monthly_growth,"
    + " CAST(12 * (c + 3 * avg_monthly_growth) AS DECIMAL(20,2)) AS projected_arr_90d, "
    + pct_sql("12 * avg_monthly_growth", "12 * c", 1, money=True)
    + " AS implied_annual_growth_pct FROM om, tg"
)

_COHORTS = ", co AS (SELECT customer_id, " + month_of("min(start_date)") + " AS cohort_month FROM l WHERE mrr_type = 'new' GROUP BY customer_id)"
_ACTIVITY = (
    ", ea AS (SELECT DISTINCT customer_id, "
    + month_of("start_date")
    + " AS active_month FROM billing_events WHERE lower(trim(status)) IN ('active', 'reactivation')"
    + " AND customer_id IS NOT NULL AND start_date IS NOT NULL)"
    + ", ta AS (SELECT DISTINCT 'tel_' || customer_id AS customer_id,"
    + " CAST(DATE '2019-01-01' + to_months(n) AS DATE) AS active_month"
    + " FROM s, range(0, 73) AS r(n) WHERE monthly_charges > 0 AND tenure > 0 AND n < least(tenure, 73))"
    + ", act AS (SELECT * FROM ea UNION SELECT * FROM ta)"
)
_RETENTION = (
    _COHORTS
    + _ACTIVITY
    + ", cs AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY cohort_month)"
    + ", cells AS (SELECT co.cohort_month, CAST((year(act.active_month) * 12 + month(act.active_month)) - (year(co.cohort_month) * 12 + month(co.cohort_month)) AS INTEGER) AS month_number,"
    + " count(DISTINCT co.customer_id) AS active_customers FROM co JOIN act ON co.customer_id = act.customer_id"
    + " WHERE act.active_month >= co.cohort_month GROUP BY 1, 2)"
    + ", ret AS (SELECT cells.cohort_month, month_number, cohort_size, active_customers, "
    + pct_sql("active_customers", "cohort_size", 1)
    + " AS retention_pct FROM cells JOIN cs ON cells.cohort_month = cs.cohort_month)"
)
CUSTOMER_COHORTS_SQL = BASE_CTES + _COHORTS + " SELECT customer_id, cohort_month FROM co"
EVENT_ACTIVITY_SQL = BASE_CTES + _ACTIVITY + " SELECT customer_id, active_month FROM ea"
TENURE_ACTIVITY_SQL = BASE_CTES + _ACTIVITY + " SELECT customer_id, active_month FROM ta"
COHORT_SIZES_SQL = BASE_CTES + _COHORTS + " SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY cohort_month"
COHORT_RETENTION_SQL = BASE_CTES + _RETENTION + " SELECT * FROM ret"
COHORT_RETENTION_SINCE_SQL = BASE_CTES + _RETENTION + " SELECT * FROM ret WHERE cohort_month >= DATE '2022-01-01'"

_PROFILE = [
    ("total_events", "true"),
    ("telco_events", "data_source = 'telco'"),
    ("stripe_events", "data_source = 'stripe'"),
    ("new_subs", "mrr_type = 'new'"),
    ("expansions", "mrr_type = 'expansion'"),
    ("contractions", "mrr_type = 'contraction'"),
    ("churns", "mrr_type = 'churn'"),
    ("reactivations", "mrr_type = 'reactivation'"),
    ("null_mrr_deltas", "mrr_delta IS NULL"),
]
LEDGER_PROFILE_SQL = BASE_CTES + " " + " UNION ALL ".join(
    f"SELECT '{name}' AS metric, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS value FROM l" for name, cond in _PROFILE
)
SOURCE_CONTRIBUTION_SQL = (
    BASE_CTES
    + " SELECT data_source, count(DISTINCT customer_id) AS unique_customers, count(*) AS total_events,"
    + " CAST(coalesce(sum(CASE WHEN mrr_type = 'new' THEN mrr_delta END), 0) AS DECIMAL(20,2)) AS new_mrr,"
    + " CAST(coalesce(sum(CASE WHEN mrr_type = 'churn' THEN mrr_delta END), 0) AS DECIMAL(20,2)) AS churned_mrr,"
    + " CAST(coalesce(sum(mrr_delta), 0) AS DECIMAL(20,2)) AS net_mrr_contribution FROM l GROUP BY data_source"
)
PLAN_MIX_SQL = (
    BASE_CTES
    + " SELECT plan_name, data_source, count(DISTINCT customer_id) AS customers, "
    + mean_sql("sum(mrr_amount)", "count(mrr_amount)", 2)
    + " AS avg_mrr, CAST(sum(mrr_amount) AS DECIMAL(20,2)) AS total_new_mrr FROM l WHERE mrr_type = 'new' GROUP BY plan_name, data_source"
)
_LOGO = (
    ", lc AS (SELECT data_source, count(DISTINCT CASE WHEN mrr_type = 'new' THEN customer_id END) AS total_customers,"
    + " count(DISTINCT CASE WHEN mrr_type = 'churn' THEN customer_id END) AS churned_customers,"
    + " CAST(abs(coalesce(sum(CASE WHEN mrr_type = 'churn' THEN mrr_delta END), 0)) AS DECIMAL(20,2)) AS total_churned_mrr"
    + " FROM l GROUP BY data_source)"
)
CHURN_BY_SOURCE_SQL = (
    BASE_CTES
    + _LOGO
    + " SELECT data_source, total_customers, churned_customers, "
    + pct_sql("churned_customers", "total_customers", 1)
    + " AS logo_churn_pct, total_churned_mrr FROM lc"
)
LOGO_CHURN_BY_SOURCE_SQL = (
    BASE_CTES
    + _LOGO
    + " SELECT data_source, total_customers, churned_customers, "
    + pct_sql("churned_customers", "total_customers", 1)
    + " AS logo_churn_pct FROM lc"
)
CONTRACT_CHURN_SQL = (
    BASE_CTES
    + ", cc AS (SELECT contract, count(*) AS total_customers, count(*) FILTER (WHERE lower(churn) = 'yes') AS churned,"
    + " sum(monthly_charges) AS sc, count(monthly_charges) AS nc, sum(tenure) AS st, count(tenure) AS nt"
    + " FROM s WHERE monthly_charges > 0 GROUP BY contract)"
    + " SELECT contract, total_customers, churned, "
    + pct_sql("churned", "total_customers", 1)
    + " AS churn_rate_pct, "
    + mean_sql("sc", "nc", 2)
    + " AS avg_monthly_charges, "
    + mean_sql("st", "nt", 1, money=False, precision=10)
    + " AS avg_tenure_months FROM cc"
)


def _plan_of(price: str, top: bool) -> str:
    top_case = " WHEN 999 THEN 'enterprise_plus'" if top else ""
    return (
        f"CASE {price} WHEN 99 THEN 'starter' WHEN 299 THEN 'pro' WHEN 499 THEN 'growth' "
        f"WHEN 799 THEN 'enterprise'{top_case} ELSE 'other' END"
    )


UPGRADE_PATHS_SQL = (
    BASE_CTES
    + f" SELECT {_plan_of('previous_mrr', False)} AS from_plan, plan_name AS to_plan, count(*) AS upgrade_count, "
    + mean_sql("sum(mrr_delta)", "count(mrr_delta)", 2)
    + " AS avg_mrr_uplift FROM l WHERE mrr_type = 'expansion' AND data_source = 'stripe' GROUP BY 1, 2"
)
PLAN_TRANSITIONS_SQL = (
    BASE_CTES
    + f" SELECT {_plan_of('previous_mrr', True)} AS from_plan, {_plan_of('mrr_amount', True)} AS to_plan, mrr_type,"
    + " count(*) AS changes, CAST(sum(mrr_delta) AS DECIMAL(20,2)) AS mrr_moved FROM l"
    + " WHERE data_source = 'stripe' AND mrr_type IN ('expansion', 'contraction') GROUP BY 1, 2, 3"
)
CHURN_BY_PLAN_SQL = (
    BASE_CTES
    + " SELECT plan_name, count(*) AS churn_events, count(DISTINCT customer_id) AS churned_customers,"
    + " CAST(abs(coalesce(sum(mrr_delta), 0)) AS DECIMAL(20,2)) AS churned_mrr FROM l"
    + " WHERE data_source = 'stripe' AND mrr_type = 'churn' GROUP BY plan_name"
)
_CHURN_M = (
    ", fn AS (SELECT customer_id, min(start_date) AS first_new FROM l WHERE mrr_type = 'new' GROUP BY customer_id)"
    + ", cm AS (SELECT "
    + whole_months_sql("fn.first_new", "l.start_date")
    + " AS m FROM l JOIN fn ON l.customer_id = fn.customer_id WHERE l.mrr_type = 'churn')"
)
CHURN_TIMING_SQL = (
    BASE_CTES
    + _CHURN_M
    + ", b AS (SELECT CASE WHEN m <= 3 THEN '0-3 months' WHEN m <= 6 THEN '4-6 months' WHEN m <= 12 THEN '7-12 months' ELSE '12+ months' END AS tenure_at_churn,"
    + " count(*) AS churned_customers FROM cm GROUP BY 1)"
    + " SELECT tenure_at_churn, churned_customers, "
    + pct_sql("churned_customers", "(SELECT sum(churned_customers) FROM b)", 1)
    + " AS pct_of_all_churned FROM b"
)
REACTIVATION_TIMING_SQL = (
    BASE_CTES
    + ", ra AS (SELECT customer_id, start_date FROM l WHERE data_source = 'stripe' AND mrr_type = 'reactivation')"
    + ", ch AS (SELECT customer_id, start_date FROM l WHERE data_source = 'stripe' AND mrr_type = 'churn')"
    + ", g AS (SELECT ra.customer_id, ra.start_date, (SELECT max(ch.start_date) FROM ch WHERE ch.customer_id = ra.customer_id"
    + " AND ch.start_date <= ra.start_date) AS last_churn FROM ra)"
    + " SELECT CAST("
    + whole_months_sql("last_churn", "start_date")
    + " AS INTEGER) AS gap_months, count(*) AS reactivations, count(DISTINCT customer_id) AS customers FROM g GROUP BY 1"
)
RAW_EVENT_PROFILE_SQL = (
    "WITH k AS (SELECT *, CASE WHEN status = 'active' THEN CASE WHEN previous_mrr IS NULL THEN 'new'"
    + " WHEN mrr_amount > previous_mrr THEN 'expansion' WHEN mrr_amount < previous_mrr THEN 'contraction' ELSE 'unchanged' END"
    + " ELSE status END AS kind FROM billing_events)"
    + " SELECT kind, false AS is_total, count(*) AS events, count(DISTINCT customer_id) AS customers,"
    + " min(start_date) AS first_date, max(start_date) AS last_date FROM k GROUP BY kind"
    + " UNION ALL SELECT NULL, true, count(*), count(DISTINCT customer_id), min(start_date), max(start_date) FROM k"
)
LATE_EVENT_RESTATEMENTS_SQL = (
    "WITH r AS (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS arrival, last_day(start_date) AS month_end"
    + " FROM billing_events WHERE start_date IS NOT NULL)"
    + " SELECT "
    + month_of("start_date")
    + " AS event_month, count(*) AS late_rows, count(DISTINCT customer_id) AS late_customers,"
    + " CAST(sum(mrr_amount) AS DECIMAL(20,2)) AS late_mrr_amount, CAST(max(arrival - month_end) AS INTEGER) AS max_days_late"
    + " FROM r WHERE arrival > month_end GROUP BY 1"
)
SNAPSHOT_CHURN_CUBE_SQL = (
    BASE_CTES
    + ", p AS (SELECT lower(trim(contract)) AS contract, internet_service, payment_method,"
    + " coalesce(lower(trim(churn)) = 'yes', false) AS churned FROM s WHERE monthly_charges > 0)"
    + ", cube_rows AS (SELECT contract, internet_service, payment_method,"
    + " CAST(grouping(contract, internet_service, payment_method) AS INTEGER) AS grouping_level,"
    + " count(*) AS customers, count(*) FILTER (WHERE churned) AS churned"
    + " FROM p GROUP BY CUBE (contract, internet_service, payment_method))"
    + " SELECT *, "
    + pct_sql("churned", "customers", 1)
    + " AS churn_rate_pct FROM cube_rows"
)
_CURRENT = (
    ", lastev AS (SELECT customer_id, arg_max(subscription_id, (start_date, subscription_id)) AS last_subscription_id,"
    + " max(start_date) AS last_event_date,"
    + " arg_max(status, (start_date, subscription_id)) AS last_status,"
    + " arg_max(mrr_amount, (start_date, subscription_id)) AS amt FROM e GROUP BY customer_id)"
    + ", cur AS (SELECT customer_id, last_subscription_id, last_event_date, last_status,"
    + " CAST(CASE WHEN lower(trim(last_status)) = 'cancelled' THEN 0 ELSE amt END AS DECIMAL(10,2)) AS current_mrr FROM lastev)"
)
CUSTOMER_CURRENT_MRR_SQL = (
    BASE_CTES + _CURRENT + " SELECT *, current_mrr > 0 AS is_active FROM cur"
)
CORRECTED_OPEN_MRR_SQL = (
    BASE_CTES
    + _CURRENT
    + ", b AS (SELECT CAST(coalesce(sum(current_mrr), 0) AS DECIMAL(20,2)) AS billing_mrr, count(*) FILTER (WHERE current_mrr > 0) AS ba FROM cur)"
    + ", sn AS (SELECT CAST(coalesce(sum(monthly_charges), 0) AS DECIMAL(20,2)) AS snapshot_mrr, count(*) AS sa FROM s"
    + " WHERE monthly_charges > 0 AND coalesce(lower(trim(churn)), '') <> 'yes')"
    + " SELECT billing_mrr, snapshot_mrr, CAST(billing_mrr + snapshot_mrr AS DECIMAL(20,2)) AS total_mrr, ba + sa AS active_customers FROM b, sn"
)
TOP_CUSTOMERS_BY_MRR_SQL = (
    BASE_CTES
    + _CURRENT
    + ", tot AS (SELECT sum(current_mrr) AS t FROM cur)"
    + ", ranked AS (SELECT CAST(row_number() OVER (ORDER BY current_mrr DESC, customer_id ASC) AS INTEGER) AS rank, customer_id, current_mrr FROM cur)"
    + " SELECT rank, customer_id, current_mrr, "
    + pct_sql("current_mrr", "t", 2, money=True)
    + " AS share_pct FROM ranked, tot WHERE rank <= 20"
)
_MONTH_STATES = (
    ", ev AS (SELECT customer_id, start_date, subscription_id, plan_name,"
    + " CASE WHEN lower(trim(status)) = 'cancelled' THEN CAST(0 AS DECIMAL(10,2)) ELSE mrr_amount END AS st FROM e)"
    + ", endm AS (SELECT " + month_of("max(start_date)") + " AS last_month FROM e)"
    + ", firsts AS (SELECT customer_id, " + month_of("min(start_date)") + " AS first_month FROM e GROUP BY customer_id)"
    + ", grid AS (SELECT f.customer_id, CAST(unnest(generate_series(f.first_month, endm.last_month, INTERVAL 1 MONTH)) AS DATE) AS month"
    + " FROM firsts f, endm)"
    + ", cms AS (SELECT g.customer_id, g.month, arg_max(ev.st, (ev.start_date, ev.subscription_id)) AS mrr,"
    + " arg_max_null(ev.plan_name, (ev.start_date, ev.subscription_id)) AS plan_name"
    + " FROM grid g JOIN ev ON ev.customer_id = g.customer_id AND ev.start_date <= last_day(g.month) GROUP BY 1, 2)"
)
CUSTOMER_MONTH_MRR_SQL = BASE_CTES + _MONTH_STATES + " SELECT customer_id, month, mrr FROM cms WHERE mrr <> 0"
ACTIVE_CUSTOMERS_BY_MONTH_SQL = (
    BASE_CTES
    + _MONTH_STATES
    + ", cal AS (SELECT CAST(unnest(generate_series(" + month_of("min(start_date)") + ", " + month_of("max(start_date)")
    + ", INTERVAL 1 MONTH)) AS DATE) AS month FROM e)"
    + " SELECT cal.month, count(cms.customer_id) FILTER (WHERE cms.mrr > 0) AS active_customers,"
    + " CAST(coalesce(sum(cms.mrr) FILTER (WHERE cms.mrr <> 0), 0) AS DECIMAL(20,2)) AS closing_mrr"
    + " FROM cal LEFT JOIN cms ON cms.month = cal.month GROUP BY cal.month"
)
PLAN_MRR_BY_MONTH_SQL = (
    BASE_CTES
    + _MONTH_STATES
    + " SELECT month, plan_name, count(*) AS customers, CAST(sum(mrr) AS DECIMAL(20,2)) AS mrr FROM cms WHERE mrr > 0 GROUP BY 1, 2"
)
COHORT_REVENUE_RETENTION_SQL = (
    BASE_CTES
    + _MONTH_STATES
    + ", bco AS (SELECT customer_id, " + month_of("min(start_date)") + " AS cohort_month FROM c WHERE mrr_type = 'new' GROUP BY 1)"
    + ", cgrid AS (SELECT DISTINCT cohort_month, CAST(unnest(generate_series(cohort_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS month"
    + " FROM bco, endm)"
    + ", sums AS (SELECT bco.cohort_month, cms.month, sum(cms.mrr) AS mrr FROM cms JOIN bco ON cms.customer_id = bco.customer_id"
    + " WHERE cms.mrr <> 0 GROUP BY 1, 2)"
    + ", cells AS (SELECT g.cohort_month, CAST((year(g.month) * 12 + month(g.month)) - (year(g.cohort_month) * 12 + month(g.cohort_month)) AS INTEGER) AS month_number,"
    + " CAST(coalesce(sums.mrr, 0) AS DECIMAL(20,2)) AS mrr FROM cgrid g LEFT JOIN sums ON sums.cohort_month = g.cohort_month AND sums.month = g.month)"
    + ", start0 AS (SELECT cohort_month, mrr AS starting_mrr FROM cells WHERE month_number = 0)"
    + " SELECT cells.cohort_month, month_number, starting_mrr, mrr, "
    + pct_sql("mrr", "starting_mrr", 1, money=True)
    + " AS revenue_retention_pct FROM cells JOIN start0 ON cells.cohort_month = start0.cohort_month"
)
CUSTOMER_SURVIVAL_CURVE_SQL = (
    BASE_CTES
    + ", sl AS (SELECT * FROM l WHERE data_source = 'stripe')"
    + ", o AS (SELECT customer_id, min(start_date) AS origin FROM sl WHERE mrr_type = 'new' GROUP BY 1)"
    + ", fc AS (SELECT o.customer_id, min(sl.start_date) AS churn_date FROM o JOIN sl ON sl.customer_id = o.customer_id"
    + " AND sl.mrr_type = 'churn' AND sl.start_date >= o.origin GROUP BY 1)"
    + ", de AS (SELECT max(start_date) AS data_end FROM sl)"
    + ", du AS (SELECT coalesce(" + whole_months_sql("o.origin", "fc.churn_date") + ", " + whole_months_sql("o.origin", "de.data_end")
    + ") AS d, fc.churn_date IS NOT NULL AS ev FROM o LEFT JOIN fc ON o.customer_id = fc.customer_id, de)"
    + ", t AS (SELECT unnest(range(0, (SELECT max(d) FROM du) + 1)) AS month_number)"
    + ", k AS (SELECT t.month_number, (SELECT count(*) FROM du WHERE d >= t.month_number) AS at_risk,"
    + " (SELECT count(*) FROM du WHERE d = t.month_number AND ev) AS churned FROM t)"
    + " SELECT CAST(month_number AS INTEGER) AS month_number, at_risk, churned,"
    + " product(1.0 - churned / at_risk) OVER (ORDER BY month_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival FROM k"
)

_LEDGER_CHECKS = {
    "check_churn_negative": "mrr_type = 'churn' AND mrr_delta >= 0",
    "check_signup_no_previous": "mrr_type = 'new' AND previous_mrr IS NOT NULL",
    "check_amount_positive": "mrr_amount <= 0",
    "check_expansion_positive": "mrr_type = 'expansion' AND mrr_delta <= 0",
    "check_cancel_has_end": "lower(trim(status)) = 'cancelled' AND end_date IS NULL",
}
CHECK_SINGLE_SIGNUP_SQL = (
    BASE_CTES + " SELECT customer_id, count(*) AS new_count FROM l WHERE mrr_type = 'new' GROUP BY 1 HAVING count(*) >= 2"
)
CHECK_UNIQUE_EVENT_ID_SQL = BASE_CTES + " SELECT subscription_id, count(*) AS cnt FROM l GROUP BY 1 HAVING count(*) >= 2"
CHECK_CHURN_NEGATIVE_SQL = BASE_CTES + f" SELECT * FROM l WHERE {_LEDGER_CHECKS['check_churn_negative']}"
CHECK_SIGNUP_NO_PREVIOUS_SQL = BASE_CTES + f" SELECT * FROM l WHERE {_LEDGER_CHECKS['check_signup_no_previous']}"
CHECK_AMOUNT_POSITIVE_SQL = BASE_CTES + f" SELECT * FROM l WHERE {_LEDGER_CHECKS['check_amount_positive']}"
CHECK_EXPANSION_POSITIVE_SQL = BASE_CTES + f" SELECT * FROM l WHERE {_LEDGER_CHECKS['check_expansion_positive']}"
CHECK_CANCEL_HAS_END_SQL = BASE_CTES + f" SELECT * FROM l WHERE {_LEDGER_CHECKS['check_cancel_has_end']}"
RUN_DATA_TESTS_SQL = (
    BASE_CTES
    + ", counts AS ("
    + "SELECT 'check_single_signup' AS test_name, (SELECT count(*) FROM (SELECT customer_id FROM l WHERE mrr_type = 'new' GROUP BY 1 HAVING count(*) >= 2)) AS violations"
    + "".join(
        f" UNION ALL SELECT '{name}', (SELECT count(*) FROM l WHERE {cond})" for name, cond in _LEDGER_CHECKS.items()
    )
    + " UNION ALL SELECT 'check_unique_event_id', (SELECT count(*) FROM (SELECT subscription_id FROM l GROUP BY 1 HAVING count(*) >= 2)))"
    + " SELECT test_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM counts"
)
STREAM_QUALITY_ALERTS_SQL = (
    BASE_CTES
    + " "
    + " UNION ALL ".join(
        f"SELECT subscription_id, '{name}' AS check_name, customer_id, event_month FROM c WHERE {_LEDGER_CHECKS[name]}"
        for name in ["check_churn_negative", "check_amount_positive", "check_cancel_has_end"]
    )
)

_BILLING_RULES = [("null_" + c, f"{c} IS NULL") for c in ["customer_id", "mrr_amount", "status", "start_date"]] + [
    (f"too_long_{c}", f"length({c}) > {n}")
    for c, n in [("subscription_id", 50), ("customer_id", 50), ("customer_name", 100), ("plan_name", 50), ("status", 20)]
]
BILLING_CONSTRAINT_VIOLATIONS_SQL = (
    "SELECT subscription_id, 'duplicate_key' AS rule, count(*) AS rows FROM billing_events"
    + " WHERE subscription_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"
    + " UNION ALL SELECT NULL, 'null_subscription_id', count(*) FROM billing_events WHERE subscription_id IS NULL HAVING count(*) > 0"
    + "".join(
        f" UNION ALL SELECT subscription_id, '{name}', count(*) FROM billing_events WHERE {cond} GROUP BY 1"
        for name, cond in _BILLING_RULES
    )
)
SNAPSHOT_CONSTRAINT_VIOLATIONS_SQL = (
    "SELECT customer_id, 'duplicate_key' AS rule, count(*) AS rows FROM account_snapshot"
    + " WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"
    + " UNION ALL SELECT NULL, 'null_customer_id', count(*) FROM account_snapshot WHERE customer_id IS NULL HAVING count(*) > 0"
    + "".join(
        f" UNION ALL SELECT customer_id, 'too_long_{c}', count(*) FROM account_snapshot WHERE length({c}) > {n} GROUP BY 1"
        for c, n in _SNAPSHOT_WIDTHS.items()
    )
)
