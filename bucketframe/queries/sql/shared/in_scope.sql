regexp_matches(object_key, '^[0-9a-zA-Z!_.*''()-]{2}')
