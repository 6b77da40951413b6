length(object_key) >= 2 AND contains(alphabet, object_key[1]) AND contains(alphabet, object_key[2])
