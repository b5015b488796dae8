SELECT relation, row_key, column_name
FROM $staged_cells
WHERE cell IS NULL
