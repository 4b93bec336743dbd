-- uses: headline_figures
WITH figures AS (
    SELECT name AS metric, round_even(value, 2)::DOUBLE AS actual
    FROM (UNPIVOT (SELECT COLUMNS(*)::DECIMAL(38, 8) FROM headline_figures) ON COLUMNS(*))
)
SELECT check_id, metric, expected, actual,
       (abs(actual - expected) < coalesce(allowed_diff, 0.01)) IS TRUE AS ok
FROM audit_expectations LEFT JOIN figures USING (metric)
