-- The newest entry of the mapping table for each label.
SELECT * FROM label_maps
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY source_company, field_name, source_label)
