SELECT bucket_name, object_key,
       CASE WHEN length(object_key) < 2 THEN 'too_short' WHEN offender = '/' THEN 'slash'
            WHEN offender = ' ' THEN 'space' WHEN unicode(offender) > 127 THEN 'non_ascii' ELSE 'other' END AS reason
FROM (SELECT *, regexp_extract(object_key, '[^0-9a-zA-Z!_.*''()-]') AS offender FROM $keys WHERE NOT $in_scope)
