"""DuckDB SQL equivalents of the queries in ``tastegrid.queries.runs``."""

from tastegrid.queries.shared_sql import COST_STEPS, FINITE_COSTS

_NUMBER_PATTERN = r"([+-]?(?:\d+\.?\d*|\.\d+)(?:E[+-]?\d+)?|Infinity|NaN)"
_REPORT_PATTERN = rf"Iteration\((\d{{1,9}})\) Cost: {_NUMBER_PATTERN} Delta: {_NUMBER_PATTERN}(?: DeltaDelta: {_NUMBER_PATTERN})?$"

REPORTS = f"""matched AS (
    SELECT log_name, line_no, regexp_extract(line, '{_REPORT_PATTERN}', ['n', 'cost', 'delta', 'change']) AS found
    FROM run_log_lines WHERE regexp_matches(line, '{_REPORT_PATTERN}')
),
reports AS (
    SELECT log_name, found.n::INT AS iteration, found.cost::DOUBLE AS cost, found.delta::DOUBLE AS delta,
        nullif(found.change, '')::DOUBLE AS delta_change
    FROM matched QUALIFY row_number() OVER (PARTITION BY log_name, iteration ORDER BY line_no) = 1
)"""

COST_DELTAS = f"""
WITH {COST_STEPS}
SELECT run_id, iteration, cost, delta, delta_change, coalesce(flat OR delta_change < 0.05, false) AS steady FROM steps
"""

STOP_ITERATION = f"""
WITH {COST_STEPS},
stops AS (
    SELECT run_id, iteration, cost, if(flat OR delta_change < 0.05, 'steady', 'limit') AS reason
    FROM steps JOIN training_runs USING (run_id) WHERE flat OR delta_change < 0.05 OR iteration >= num_iter
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY iteration) = 1
)
SELECT run_id, iteration AS stop_iteration, cost AS stop_cost, coalesce(reason, 'unfinished') AS reason
FROM training_runs LEFT JOIN stops USING (run_id)
"""

RUN_COST_HISTORIES = f"""
WITH {FINITE_COSTS},
compared AS (SELECT *, cost > lag(cost) OVER (PARTITION BY run_id ORDER BY iteration) AS rose FROM finite)
SELECT run_id, list(cost ORDER BY iteration) AS costs, count(*) AS n_iterations, max(iteration) AS last_iteration,
    arg_max(cost, iteration) AS last_cost, min(cost) AS lowest_cost, count(*) FILTER (rose) AS n_rises
FROM compared GROUP BY run_id
"""

TOLERANCE_SWEEP = f"""
WITH {COST_STEPS},
tolerances AS (SELECT unnest([0.01, 0.02, 0.05, 0.1, 0.2])::DOUBLE AS stop_tolerance),
per_run AS (
    SELECT stop_tolerance, run_id, max(iteration) AS last_iteration, arg_max(cost, iteration) AS last_cost,
        min(iteration) FILTER (flat OR delta_change < stop_tolerance) AS steady_iteration,
        arg_min(cost, iteration) FILTER (flat OR delta_change < stop_tolerance) AS steady_cost
    FROM steps, tolerances GROUP BY stop_tolerance, run_id
)
SELECT stop_tolerance, count(run_id) AS n_runs, count(steady_iteration) AS n_steady,
    coalesce(sum(last_iteration - steady_iteration), 0)::BIGINT AS iterations_saved,
    avg(coalesce(steady_cost, last_cost) / last_cost) FILTER (last_cost > 0) AS mean_cost_ratio
FROM tolerances LEFT JOIN per_run USING (stop_tolerance) GROUP BY stop_tolerance
"""

CONVERGENCE_BY_LAMBDA = f"""
WITH {FINITE_COSTS},
ratios AS (
    SELECT reg, own.iteration, own.cost / start.cost AS ratio
    FROM finite own JOIN finite start USING (run_id) JOIN training_runs USING (run_id)
    WHERE start.iteration = 1 AND start.cost > 0 AND isfinite(reg)
)
SELECT reg, iteration, count(*) AS n_runs, min(ratio) AS min_ratio, median(ratio) AS median_ratio,
    max(ratio) AS max_ratio
FROM ratios GROUP BY reg, iteration
"""

REPEAT_RUN_AGREEMENT = f"""
WITH {FINITE_COSTS},
repeats AS (
    SELECT run_id,
        first_value(run_id) OVER (PARTITION BY input_path, max_user_id, reg ORDER BY started_at, run_id) AS base_run_id
    FROM training_runs WHERE max_user_id IS NOT NULL AND reg IS NOT NULL QUALIFY run_id <> base_run_id
),
gaps AS (
    SELECT repeats.run_id, own.iteration,
        if(own.cost = base.cost, 0, abs(own.cost - base.cost) / greatest(abs(own.cost), abs(base.cost))) AS gap
    FROM repeats JOIN finite own USING (run_id)
    JOIN finite base ON base.run_id = base_run_id AND base.iteration = own.iteration
)
SELECT run_id, base_run_id, count(gap) AS n_compared, max(gap) AS max_gap,
    min(iteration) FILTER (gap > 1e-9) AS first_mismatch
FROM repeats LEFT JOIN gaps USING (run_id) GROUP BY run_id, base_run_id
"""

PARSE_TRAINING_LOGS = f"WITH {REPORTS} SELECT * FROM reports"

AUDIT_TRAINING_LOGS = f"""
WITH {REPORTS},
compared AS (
    SELECT own.*, if(isfinite(own.cost) AND isfinite(before.cost), own.cost - before.cost, NULL) AS step
    FROM reports own LEFT JOIN reports before ON own.log_name = before.log_name AND before.iteration = own.iteration - 1
)
SELECT log_name, count(iteration) AS n_reports, max(iteration) AS last_iteration,
    coalesce(max(iteration), 0) - count(*) FILTER (iteration >= 1) AS n_missing,
    count(*) FILTER (NOT isfinite(cost)) AS n_not_finite,
    count(*) FILTER (step > 0) AS n_rises,
    count(step) FILTER (isnan(delta) OR abs(delta - abs(step)) > 1e-9 * abs(cost)) AS n_wrong_deltas
FROM (SELECT DISTINCT log_name FROM run_log_lines) LEFT JOIN compared USING (log_name) GROUP BY log_name
"""
