SELECT report_name, report_group, len(coalesce(cases, [])) AS report_rows,
       coalesce(list_sum(cases), 0)::BIGINT AS cases_covered
FROM (VALUES
    ('market', 'regional_market_leaders', (SELECT list(total_encounters) FROM regional_market_leaders)),
    ('market', 'regional_cost_bands', (SELECT list(encounters) FROM regional_cost_bands)),
    ('market', 'regional_market_share', (SELECT list(hospital_volume) FROM regional_market_share)),
    ('clinical', 'severity_benchmark', (SELECT list(total_cases) FROM severity_benchmark)),
    ('clinical', 'diagnosis_financial_ranking',
        (SELECT list(total_cases) FROM diagnosis_financial_ranking)),
    ('clinical', 'surgical_vs_medical', (SELECT list(total_cases) FROM surgical_vs_medical)),
    ('payer', 'payer_concentration', (SELECT list(total_encounters) FROM payer_concentration)),
    ('payer', 'payer_cost_variance', (SELECT list(0) FROM payer_cost_variance)),
    ('payer', 'facility_payer_mix', (SELECT list(total_cases) FROM facility_payer_mix)),
    ('demographics', 'demographic_outcomes', (SELECT list(total_cases) FROM demographic_outcomes)),
    ('demographics', 'severity_adjusted_equity',
        (SELECT list(total_cases) FROM severity_adjusted_equity)),
    ('demographics', 'admission_outcomes', (SELECT list(total_cases) FROM admission_outcomes)),
    ('outcomes', 'mortality_by_condition', (SELECT list(total_cases) FROM mortality_by_condition)),
    ('outcomes', 'facility_scorecard', (SELECT list(total_cases) FROM facility_scorecard)),
    ('outcomes', 'post_acute_transfers', (SELECT list(total_cases) FROM post_acute_transfers))
) reports(report_group, report_name, cases)
