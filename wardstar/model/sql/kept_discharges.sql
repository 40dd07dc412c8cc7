-- The encounters, with the wording that the clinical dimension gives their diagnosis group.
SELECT *, max(apr_drg_description) OVER (PARTITION BY clinical) AS diagnosis
FROM typed_discharges
QUALIFY kept
