-- The lines of the CSV files that have no fault.
FROM {{csv_lines}} ANTI JOIN {{typed_landing}} USING (file_name)
