SELECT *, false AS copied FROM $dest UNION ALL SELECT *, true FROM $missing
