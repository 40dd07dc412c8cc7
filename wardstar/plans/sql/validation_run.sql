SELECT report_name, report_rows, coalesce(figure, 0)::BIGINT AS headline
FROM (
    SELECT 'row_counts', count(*), max(total_rows) - min(total_rows) FROM row_counts
    UNION ALL SELECT 'null_foreign_keys', count(*), sum(null_payment_id) FROM null_foreign_keys
    UNION ALL SELECT 'duplicate_business_keys', count(*), sum(count) FROM duplicate_business_keys
    UNION ALL SELECT 'encounter_uniqueness', count(*), sum(unique_encounters) FROM encounter_uniqueness
    UNION ALL SELECT 'measure_profile', count(*), sum(total_rows) FROM measure_profile
    UNION ALL SELECT 'top_combinations', count(*), sum(encounter_count) FROM top_combinations
) reports(report_name, report_rows, figure)
