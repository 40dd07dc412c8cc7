WITH compared AS (
    SELECT severity_label, has_procedure,
           NOT has_procedure AND ccsr_diagnosis_code IS NOT NULL AS is_match,
           cents - avg(cents) FILTER (is_match) OVER stratum AS extra_cents,
           went_home - avg(went_home) FILTER (is_match) OVER stratum AS extra_home
    FROM kept_discharges
    WINDOW stratum AS (PARTITION BY ccsr_diagnosis_code, apr_severity_of_illness_code, age_label)
)
SELECT severity_label, count(*) AS surgical_cases, count(extra_cents) AS matched_cases,
       favg(extra_cents) / 100 AS cost_premium, 100 * favg(extra_home) AS home_gap_pct
FROM compared
WHERE has_procedure
GROUP BY severity_label
