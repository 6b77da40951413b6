SELECT * FROM $origin WHERE in_scope AND object_key NOT IN (SELECT object_key FROM dest_objects)
