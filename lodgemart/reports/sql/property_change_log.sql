WITH versions AS $listing_versions
SELECT new.property_id, new.valid_from AS changed_at,
       CASE WHEN old.property_id IS NULL THEN 'listed' WHEN new.is_deleted THEN 'delisted'
            WHEN old.is_deleted THEN 'relisted' ELSE 'changed' END AS change_kind,
       if(old.property_id IS NULL, '', concat_ws(',',
           if(old.property_name IS DISTINCT FROM new.property_name, 'property_name', NULL),
           if(old.status IS DISTINCT FROM new.status, 'status', NULL),
           if(old.nightly_rate IS DISTINCT FROM new.nightly_rate, 'nightly_rate', NULL),
           if(old.city IS DISTINCT FROM new.city, 'city', NULL),
           if(old.bedrooms IS DISTINCT FROM new.bedrooms, 'bedrooms', NULL)
       )) AS changed_columns,
       old.nightly_rate AS old_rate, new.nightly_rate AS new_rate
FROM versions AS new
LEFT JOIN versions AS old ON old.property_id = new.property_id AND old.valid_to = new.valid_from
