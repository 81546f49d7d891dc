-- Street, city and state of each owner address, counted from the right.
SELECT unique_id, owner_address,
              CASE WHEN len(string_split(replace(owner_address, ',', '.'), '.')) <= 4
            THEN nullif(string_split(replace(owner_address, ',', '.'), '.')[-3], '') END AS owner_split_address,
       CASE WHEN len(string_split(replace(owner_address, ',', '.'), '.')) <= 4
            THEN nullif(string_split(replace(owner_address, ',', '.'), '.')[-2], '') END AS owner_split_city,
       CASE WHEN len(string_split(replace(owner_address, ',', '.'), '.')) <= 4
            THEN nullif(string_split(replace(owner_address, ',', '.'), '.')[-1], '') END AS owner_split_state
FROM housing_sales
