-- Every change once, cleaned and labelled.
SELECT DISTINCT ON (change_id) * FROM typed_records WHERE origin = 'changes'
