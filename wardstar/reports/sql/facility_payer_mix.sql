WITH facilities AS (
    SELECT facility_name, count(payer_category) AS n, histogram(payer_category) AS payers
    FROM kept_discharges
    GROUP BY facility_name
    HAVING n >= 500
    ORDER BY n DESC, facility_name
    LIMIT 20
), shares AS (
    SELECT *, [round(1000 * coalesce(payers[payer], 0) / n) / 10 FOR payer IN
               ['Medicare', 'Medicaid', 'Private', 'Self-Pay', 'Government', 'Other']] AS pct
    FROM facilities
)
SELECT facility_name, n AS total_cases, pct[1] AS medicare_pct, pct[2] AS medicaid_pct,
       pct[3] AS private_pct, pct[4] AS self_pay_pct, pct[5] AS government_pct,
       pct[6] AS other_pay_pct
FROM shares
